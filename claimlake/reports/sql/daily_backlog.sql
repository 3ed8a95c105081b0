WITH spans AS (
    SELECT file_state, make_timestamp(epoch_us(changed_at))::DATE AS first_day,
        coalesce(lead(first_day) OVER (PARTITION BY file_id ORDER BY changed_at, change_id),
            max(first_day) OVER () + 1) AS end_day
    FROM state_changes
)
SELECT backlog_date, file_state, count(*) AS files
FROM (SELECT unnest(range(first_day, end_day, INTERVAL 1 DAY))::DATE AS backlog_date, file_state FROM spans)
GROUP BY ALL
