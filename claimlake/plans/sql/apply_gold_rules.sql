-- uses: silver
SELECT s.lot, s.file_id, s.message_id, s.resource_ref, s.isrc,
    coalesce(rule_reason, 'ACCEPTED') AS decision,
    CASE WHEN rule_reason IS NULL THEN duration_sec END AS duration_sec,
    CASE WHEN rule_reason IS NULL THEN reference_date END AS reference_date,
    CASE WHEN rule_reason IS NULL AND s.isrc IN (SELECT isrc FROM registered_isrcs)
        THEN 'ISRC_ALREADY_REGISTERED' END AS flags,
    CASE WHEN rule_reason IS NOT NULL THEN 0 ELSE (
        SELECT count(*) FROM contributors c
        WHERE c.file_id = s.file_id AND c.resource_ref IS NOT DISTINCT FROM s.resource_ref
    ) END AS credits,
    CASE WHEN f.file_state = 'PARSED' THEN 'RULED' ELSE f.file_state END AS new_state
FROM silver s
LEFT JOIN file_index f ON f.file_id = s.file_id
WHERE s.lot IN (SELECT lot FROM file_index WHERE file_state = 'PARSED')
