-- uses: gated_recordings
WITH checks AS (
    SELECT lot, gate_reason,
        unnest(['TITLE_MISSING', 'TITLE_TOO_LONG', 'ISRC_INVALID', 'DURATION_INVALID', 'NO_HOLDER']) AS reason
    FROM gated_recordings
), counted AS (
    SELECT lot, reason, count(*) AS declared, count(*) FILTER (gate_reason = reason) AS failed
    FROM checks
    GROUP BY ALL
)
SELECT *, failed / declared AS fail_rate,
    sum(failed) OVER earlier / sum(declared) OVER earlier AS baseline_rate,
    coalesce(failed >= 10 AND failed * sum(declared) OVER earlier > 2 * declared * sum(failed) OVER earlier,
        false) AS is_alert
FROM counted
WINDOW earlier AS (PARTITION BY reason ORDER BY lot ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
