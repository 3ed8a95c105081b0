WITH entered AS (
    SELECT target_id, message_id, isrc, count(DISTINCT l.file_id) AS source_files,
        first(l.file_id ORDER BY l.loaded_at, l.file_id) AS file_id, min(l.loaded_at) AS loaded_at
    FROM target_keys
    LEFT JOIN load_ledger l USING (target_id, message_id, isrc)
    GROUP BY target_id, message_id, isrc
)
SELECT e.*, f.lot, f.raw_path, m.sender_id
FROM entered e
LEFT JOIN file_index f USING (file_id)
LEFT JOIN messages m USING (file_id)
