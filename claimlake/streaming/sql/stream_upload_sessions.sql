-- uses: deliveries
WITH marked AS (
    SELECT *, delivered_at - lag(delivered_at) OVER (PARTITION BY lot ORDER BY delivered_at)
        > INTERVAL 30 MINUTE AS opens
    FROM deliveries
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY lot ORDER BY delivered_at) AS session_no FROM marked
)
SELECT lot, min(delivered_at) AS first_at, max(delivered_at) AS last_at, count(*) AS files,
    sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY lot, session_no
