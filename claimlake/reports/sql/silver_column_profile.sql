-- uses: silver
WITH names AS (
    SELECT unnest(range(8)) AS place,
        unnest(['resource_ref', 'isrc', 'title', 'duration_iso', 'release_date', 'creation_date',
            'holder_id', 'holder_name']) AS column_name
), cells AS (
    SELECT unnest(range(8)) AS place,
        unnest([resource_ref, isrc, title, duration_iso, release_date, creation_date, holder_id, holder_name])
            AS value
    FROM silver
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY place, value) AS frequency FROM cells
)
SELECT column_name, count(frequency) AS row_count, count(frequency) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM names
LEFT JOIN counted USING (place)
GROUP BY column_name
