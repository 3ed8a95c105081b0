-- uses: gold
WITH files AS (
    SELECT message_id, isrc, first(file_id ORDER BY loaded_at, file_name, file_id) AS loaded_file_id,
        last(file_id ORDER BY received_at, lot, file_name, file_id) AS latest_file_id
    FROM load_ledger
    JOIN file_index USING (file_id)
    GROUP BY message_id, isrc
), speaking AS (
    SELECT * FROM gold
    WHERE duration_sec IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, message_id, isrc
        ORDER BY resource_ref NULLS FIRST, title, duration_sec, reference_date, holder_id, share_pct
    ) = 1
), cells AS (
    SELECT file_id, message_id, isrc,
        unnest(['title', 'duration_sec', 'reference_date', 'holder_id', 'share_pct']) AS column_name,
        unnest([title, duration_sec::VARCHAR, reference_date, holder_id,
            replace(replace(share_pct::VARCHAR, 'inf', 'Infinity'), 'nan', 'NaN')]) AS value
    FROM speaking
)
SELECT f.*, column_name, a.value AS loaded_value, b.value AS latest_value
FROM files f
JOIN cells a USING (message_id, isrc)
JOIN cells b USING (message_id, isrc, column_name)
WHERE a.file_id = loaded_file_id AND b.file_id = latest_file_id AND a.value <> b.value
