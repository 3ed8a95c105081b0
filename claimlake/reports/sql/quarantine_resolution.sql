-- uses: gated_recordings
WITH timed AS (
    SELECT file_id, message_id, resource_ref, gate_reason AS reason, received_at, count(*) AS row_count
    FROM gated_recordings
    JOIN file_index USING (file_id)
    GROUP BY ALL
)
SELECT f.file_id, f.message_id, f.resource_ref, f.reason, f.row_count,
    first(p.file_id ORDER BY p.received_at, p.file_id) AS repair_file_id,
    min(epoch_us(p.received_at) - epoch_us(f.received_at)) // 1000000 AS wait_sec
FROM timed f
LEFT JOIN timed p ON p.message_id = f.message_id AND p.resource_ref = f.resource_ref
    AND p.reason IS NULL AND p.received_at > f.received_at
WHERE f.reason IS NOT NULL
GROUP BY ALL
