-- uses: gated_recordings
WITH keyed AS (
    SELECT file_id, gate_reason, g AS whole_row,
        unnest(['resource_ref', 'isrc']) AS key_name, unnest([resource_ref, isrc]) AS key_value
    FROM gated_recordings g
)
SELECT file_id, key_name, key_value, count(*) AS row_count, count(*) FILTER (gate_reason IS NULL) AS passed,
    count(DISTINCT whole_row) AS variants
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
