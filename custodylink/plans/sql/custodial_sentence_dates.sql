SELECT DISTINCT crn, sentence.start_date AS start_date FROM convictions
WHERE custody IS NOT NULL AND sentence IS NOT NULL AND sentence.start_date IS NOT NULL
