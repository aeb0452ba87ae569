"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

from custodylink.plans import jobs
from tests.compare import duckdb_rows

EXACT_LAGS = """
WITH d AS (
    SELECT DISTINCT delivery_id, received_at, body FROM envelopes
), b AS (
    SELECT *, CASE WHEN ok THEN body ELSE '{}' END AS jb FROM (
        SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT', false) AS ok
        FROM d)
), m AS (
    SELECT *, json_extract_string(jb, '$.Message') AS msg FROM b
), j AS (
    SELECT *, CASE WHEN ok AND coalesce(json_valid(msg), false)
        AND json_type(CASE WHEN json_valid(msg) THEN msg ELSE '{}' END) = 'OBJECT' THEN msg ELSE NULL END AS jm FROM m
)
SELECT json_extract_string(jb, '$.MessageAttributes.eventType.Value') AS event_type,
    epoch(received_at - TRY_CAST(json_extract_string(jm, '$.eventDatetime') AS TIMESTAMP)) AS lag
FROM j
WHERE jm IS NOT NULL AND json_extract_string(jb, '$.MessageAttributes.eventType.Value') IS NOT NULL
  AND TRY_CAST(json_extract_string(jm, '$.eventDatetime') AS TIMESTAMP) IS NOT NULL
"""

EXACT_BOOKINGS = """
WITH b AS (
    SELECT received_at, CASE WHEN ok THEN body ELSE '{}' END AS jb, ok FROM (
        SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT', false) AS ok
        FROM envelopes)
), m AS (
    SELECT *, json_extract_string(jb, '$.Message') AS msg FROM b
), j AS (
    SELECT received_at, CASE WHEN ok AND coalesce(json_valid(msg), false)
        AND json_type(CASE WHEN json_valid(msg) THEN msg ELSE '{}' END) = 'OBJECT' THEN msg END AS jm FROM m
), k AS (
    SELECT received_at, CASE
        WHEN json_type(jm, '$.bookingId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(jm->>'$.bookingId' AS BIGINT)
        WHEN json_type(jm, '$.bookingId') = 'VARCHAR' AND regexp_full_match(jm->>'$.bookingId', '[0-9]+')
            THEN TRY_CAST(jm->>'$.bookingId' AS BIGINT) END AS booking_id
    FROM j WHERE jm IS NOT NULL
)
SELECT CAST(received_at AS DATE) AS day, count(*) AS events, count(DISTINCT booking_id) AS bookings
FROM k WHERE booking_id IS NOT NULL GROUP BY 1
"""


def test_arrival_lag_quantiles_are_within_one_percent_in_rank(spark, sf001):
    _, rows = duckdb_rows(sf001, EXACT_LAGS)
    lags: dict[str, list[float]] = {}
    for event_type, lag in rows:
        lags.setdefault(event_type, []).append(lag)
    result = {r["event_type"]: r for r in jobs.arrival_lag_quantiles_job(spark, sf001).collect()}
    assert set(result) == set(lags)
    for event_type, values in lags.items():
        values.sort()
        n = len(values)
        assert result[event_type]["n"] == n
        for column, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            value = result[event_type][column]
            low, high = bisect.bisect_left(values, value - 1e-6), bisect.bisect_right(values, value + 1e-6)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1, (event_type, column)


def test_bookings_per_day_within_five_percent(spark, sf001):
    _, rows = duckdb_rows(sf001, EXACT_BOOKINGS)
    exact = {day: (events, bookings) for day, events, bookings in rows}
    result = {r["day"]: (r["events"], r["bookings"]) for r in jobs.approx_bookings_per_day_job(spark, sf001).collect()}
    assert set(result) == set(exact)
    within = 0
    for day, (events, bookings) in exact.items():
        assert result[day][0] == events
        within += abs(result[day][1] - bookings) <= 0.05 * bookings
    assert within >= 0.95 * len(exact)
