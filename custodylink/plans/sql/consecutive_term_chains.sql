WITH RECURSIVE nodes AS (
    SELECT booking_id, sentence_sequence AS node, any_value(consecutive_to) AS next
    FROM sentence_terms GROUP BY booking_id, sentence_sequence
),
walk(booking_id, start, cur, steps, visited) AS (
    SELECT booking_id, node, node, 0, [node] FROM nodes
    UNION ALL
    SELECT w.booking_id, w.start, n.next, w.steps + 1, list_append(w.visited, n.next)
    FROM walk w JOIN nodes n ON n.booking_id = w.booking_id AND n.node = w.cur
    WHERE n.next IS NOT NULL AND NOT list_contains(w.visited, n.next)
      AND EXISTS (SELECT 1 FROM nodes m WHERE m.booking_id = w.booking_id AND m.node = n.next)
),
last AS (SELECT booking_id, start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY booking_id, start)
SELECT l.booking_id, l.start AS sentence_sequence,
    CASE WHEN n.next IS NULL THEN l.cur END AS root_sequence, CAST(l.steps AS INTEGER) AS depth
FROM last l JOIN nodes n ON n.booking_id = l.booking_id AND n.node = l.cur
