SELECT split_part(file_path, '/', 1) AS lot, split_part(file_path, '/', 2) AS file_name,
    sha256(payload) AS file_id, octet_length(payload) AS size_bytes, delivered_at
FROM delivered_files
WHERE starts_with(file_path, 'lote_') AND ends_with(file_path, '.xml') AND len(split(file_path, '/')) = 2
