WITH versions AS (
    SELECT message_id, (row_number() OVER in_order)::INTEGER AS version_no, file_id,
        lag(file_id) OVER in_order AS previous_file_id
    FROM messages
    JOIN file_index USING (file_id)
    WINDOW in_order AS (PARTITION BY message_id ORDER BY received_at, file_id)
), contents AS (
    SELECT file_id AS source, resource_ref,
        list_sort(list(DISTINCT struct_pack(
            isrc, title, duration_iso, release_date, creation_date, holder_id, share_pct
        ))) AS content
    FROM recordings
    WHERE resource_ref IS NOT NULL
    GROUP BY file_id, resource_ref
)
SELECT message_id, version_no, resource_ref, file_id, previous_file_id,
    CASE WHEN earlier.content IS NULL THEN 'ADDED'
        WHEN later.content IS NULL THEN 'REMOVED'
        ELSE 'CHANGED' END AS difference
FROM (SELECT * FROM versions JOIN contents ON source = file_id) later
FULL JOIN (SELECT * FROM versions JOIN contents ON source = previous_file_id) earlier
    USING (message_id, version_no, resource_ref, file_id, previous_file_id)
WHERE version_no > 1 AND later.content IS DISTINCT FROM earlier.content
