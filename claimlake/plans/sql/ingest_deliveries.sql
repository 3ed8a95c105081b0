-- uses: deliveries
SELECT lot, file_name, file_id, size_bytes,
    CASE WHEN row_number() OVER (PARTITION BY file_id ORDER BY lot, file_name) = 1
        AND file_id NOT IN (SELECT file_id FROM file_index) THEN 'NEW' ELSE 'REPEATED' END AS outcome
FROM deliveries
