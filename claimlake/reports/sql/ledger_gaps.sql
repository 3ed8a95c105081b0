-- uses: gold
WITH gaps AS (
    SELECT 'NOT_IN_LEDGER' AS gap, file_id, message_id, isrc, NULL::BIGINT AS target_id
    FROM gold
    ANTI JOIN load_ledger USING (file_id, isrc)
    WHERE file_id IN (SELECT file_id FROM file_index WHERE file_state = 'LOADED')
    UNION ALL
    SELECT CASE WHEN target_id IN (SELECT target_id FROM target_keys) THEN 'WRONG_KEY'
        ELSE 'ONLY_IN_LEDGER' END, file_id, message_id, isrc, target_id
    FROM load_ledger
    ANTI JOIN target_keys USING (target_id, message_id, isrc)
    UNION ALL
    SELECT 'ONLY_IN_TARGET', NULL, message_id, isrc, target_id
    FROM target_keys
    ANTI JOIN load_ledger USING (target_id)
)
SELECT *, count(*) AS row_count FROM gaps GROUP BY ALL
