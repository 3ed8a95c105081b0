-- uses: deliveries
WITH places AS (
    SELECT file_id, lot, file_name FROM deliveries UNION SELECT file_id, lot, file_name FROM file_index
)
SELECT p.file_id, count(*) AS places, count(DISTINCT p.lot) AS lots,
    coalesce(min(f.lot), min(p.lot)) AS kept_lot,
    coalesce(min(f.file_name), first(p.file_name ORDER BY p.lot, p.file_name)) AS kept_name,
    count(f.file_id) > 0 AS was_indexed,
    (count(*) - 1) * (SELECT min(size_bytes) FROM deliveries d WHERE d.file_id = p.file_id) AS wasted_bytes
FROM places p
LEFT JOIN file_index f ON f.file_id = p.file_id
GROUP BY p.file_id
HAVING count(*) > 1
