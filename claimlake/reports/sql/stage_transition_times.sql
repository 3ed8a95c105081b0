WITH steps AS (
    SELECT file_id, lag(file_state) OVER in_order AS from_state, file_state AS to_state,
        (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order)) // 1000000 AS wait_sec
    FROM (SELECT DISTINCT * FROM state_changes)
    WINDOW in_order AS (PARTITION BY file_id ORDER BY changed_at, change_id)
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY from_state, to_state ORDER BY wait_sec) AS covered
    FROM steps
    WHERE from_state IS NOT NULL
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT file_id) AS files,
    min(wait_sec) FILTER (covered >= 0.5) AS median_sec, min(wait_sec) FILTER (covered >= 0.95) AS p95_sec,
    max(wait_sec) AS max_sec,
    to_state IN ('QUARANTINED', 'RECEIVED')
        OR [from_state, to_state] IN (['RECEIVED', 'PARSED'], ['PARSED', 'RULED'], ['RULED', 'LOADED'])
        AS is_expected
FROM ranked
GROUP BY from_state, to_state
