-- uses: silver
WITH members AS (
    SELECT file_id, isrc, count(*) OVER (PARTITION BY file_id) AS size FROM silver GROUP BY file_id, isrc
)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, count(*) AS shared_isrcs,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a
JOIN members b ON a.isrc = b.isrc AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING count(*) >= 3 AND 5 * count(*) >= 4 * (a.size + b.size - count(*))
