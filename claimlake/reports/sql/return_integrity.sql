-- uses: loaded_messages
WITH returned AS (
    SELECT m.*, status_xml,
        CASE WHEN status_xml IS NOT NULL AND json_valid(manifest) AND regexp_matches(manifest, '^\s*\{')
            THEN manifest END AS stated,
        (SELECT count(*) FROM recordings r WHERE r.file_id = m.file_id) AS expected_items
    FROM loaded_messages m
    LEFT JOIN sent_returns USING (file_id)
), checked AS (
    SELECT *, CASE WHEN json_type(stated, 'items') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(stated ->> 'items' AS BIGINT) END AS manifest_items
    FROM returned
)
SELECT file_id, 'RETURN_MISSING' AS problem, lot, message_id, expected_items, manifest_items
FROM checked WHERE stated IS NULL
UNION ALL
SELECT file_id, 'RETURN_ALTERED', lot, message_id, expected_items, manifest_items
FROM checked WHERE stated IS NOT NULL AND (stated ->> 'sha256') IS DISTINCT FROM sha256(status_xml)
UNION ALL
SELECT file_id, 'RETURN_COUNT', lot, message_id, expected_items, manifest_items
FROM checked WHERE stated IS NOT NULL AND manifest_items IS DISTINCT FROM expected_items
