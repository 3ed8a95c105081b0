-- uses: generate_status_returns
WITH stated AS (
    SELECT file_id, json_extract(
        CASE WHEN json_valid(manifest) THEN manifest END,
        ['$.by_status.Accepted', '$.by_status.PotentialConflict', '$.by_status.Rejected']
    ) AS counts
    FROM sent_returns
), sent AS (
    SELECT file_id, [c::BIGINT FOR c IN counts IF json_type(c) IN ('BIGINT', 'UBIGINT')] AS counts FROM stated
)
SELECT file_id, lot, message_id, counts[1] AS sent_accepted, counts[2] AS sent_conflicts,
    counts[3] AS sent_rejected, accepted, conflicts, rejected
FROM generate_status_returns
JOIN sent USING (file_id)
WHERE len(counts) = 3 AND counts <> [accepted, conflicts, rejected]
