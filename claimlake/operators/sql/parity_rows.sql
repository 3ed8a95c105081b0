-- uses: gold, silver
-- Every pair of a new and a legacy row, and every row without a partner.
WITH new_rows AS (
    SELECT g.message_id, g.isrc, g.title, g.duration_sec::VARCHAR AS duration_sec, g.reference_date,
        g.holder_id, s.release_date, s.creation_date, true AS is_there
    FROM gold g
    JOIN silver s ON s.file_id = g.file_id AND s.resource_ref IS NOT DISTINCT FROM g.resource_ref
), old_rows AS (
    SELECT nullif(message_id, '') AS message_id, nullif(isrc, '') AS isrc, nullif(title, '') AS title,
        nullif(duration_sec, '') AS duration_sec, nullif(reference_date, '') AS reference_date,
        nullif(holder_id, '') AS holder_id, true AS is_there
    FROM legacy_recordings
)
SELECT message_id, isrc, n.release_date, n.creation_date,
    CASE WHEN o.is_there IS NULL THEN 'ONLY_NEW' WHEN n.is_there IS NULL THEN 'ONLY_LEGACY' END AS side,
    [n.title, n.duration_sec, n.reference_date, n.holder_id] AS new_values,
    [o.title, o.duration_sec, o.reference_date, o.holder_id] AS legacy_values
FROM new_rows n
FULL JOIN old_rows o USING (message_id, isrc)
