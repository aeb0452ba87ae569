WITH RECURSIVE pairs AS (
    SELECT DISTINCT i.booking_id, trim(i.value, ' 	
') AS old_offender_no, b.offender_no AS new_offender_no
    FROM booking_identifiers i JOIN bookings b ON b.booking_id = i.booking_id WHERE i.type = 'MERGED'
),
edges AS (SELECT old_offender_no AS node, arg_max(new_offender_no, booking_id) AS next FROM pairs GROUP BY old_offender_no),
walk(start, cur, hops, visited) AS (
    SELECT node, node, 0, [node] FROM edges
    UNION ALL
    SELECT w.start, e.next, w.hops + 1, list_append(w.visited, e.next)
    FROM walk w JOIN edges e ON e.node = w.cur
    WHERE NOT list_contains(w.visited, e.next)
),
last AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start)
SELECT l.start AS old_offender_no,
    CASE WHEN e.node IS NULL THEN l.cur END AS final_offender_no, CAST(l.hops AS INTEGER) AS hops
FROM last l LEFT JOIN edges e ON e.node = l.cur
