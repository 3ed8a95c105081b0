-- uses: gated_recordings, loaded_messages
WITH items AS (
    SELECT m.*, resource_ref, isrc, gate_reason, rule_reason, coalesce(gate_reason, rule_reason) AS reason,
        ('0' || regexp_replace(coalesce(resource_ref, ''), '[^0-9]', '', 'g'))::BIGNUM AS number
    FROM gated_recordings
    JOIN loaded_messages m USING (file_id)
)
SELECT file_id,
    row_number() OVER (
        PARTITION BY file_id
        ORDER BY number, resource_ref NULLS FIRST, gate_reason IS NOT NULL, rule_reason IS NOT NULL,
            isrc NULLS FIRST, reason
    )::INTEGER AS item_no,
    lot, message_id, resource_ref, isrc,
    CASE WHEN reason IS NOT NULL THEN 'Rejected'
        WHEN isrc IN (SELECT isrc FROM registered_isrcs) THEN 'PotentialConflict'
        ELSE 'Accepted' END AS status,
    reason
FROM items
