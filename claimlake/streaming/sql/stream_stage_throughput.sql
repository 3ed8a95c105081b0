SELECT to_timestamp(floor((epoch(changed_at) - 6 * 3600) / 86400) * 86400 + 6 * 3600) AS day_start,
    file_state, count(*) AS changes,
    count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
    max(changed_at) AS last_changed_at
FROM (SELECT DISTINCT * FROM state_changes)
GROUP BY ALL
