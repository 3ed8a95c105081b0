SELECT raw_path, file_id,
    CASE WHEN payload IS NULL THEN 'RAW_MISSING'
        WHEN file_id IS NULL THEN 'NOT_INDEXED'
        ELSE 'RAW_ALTERED' END AS problem,
    file_state, size_bytes AS expected_bytes, octet_length(payload) AS actual_bytes,
    sha256(payload) AS actual_sha256
FROM file_index
FULL JOIN raw_archive USING (raw_path)
WHERE sha256(payload) IS DISTINCT FROM file_id
