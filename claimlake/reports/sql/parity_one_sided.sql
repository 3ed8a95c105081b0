-- uses: parity_rows
WITH lonely AS (
    SELECT side, message_id, isrc, count(*) AS row_count FROM parity_rows WHERE side IS NOT NULL GROUP BY ALL
)
SELECT side, message_id, isrc, row_count,
    CASE WHEN side = 'ONLY_NEW' THEN NULL
        WHEN message_id IS NULL OR isrc IS NULL THEN 'NO_KEY'
        WHEN count(rule_reason) > 0 THEN 'REJECTED'
        WHEN count(gate_reason) > 0 THEN 'QUARANTINED'
        ELSE 'NOT_DECLARED' END AS cause
FROM lonely
LEFT JOIN gated_recordings USING (message_id, isrc)
GROUP BY side, message_id, isrc, row_count
