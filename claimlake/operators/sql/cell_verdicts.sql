-- uses: parity_rows
-- DuckDB upper-cases letter by letter, so the letters that turn into two are spelled out.
WITH cells AS (
    SELECT message_id, isrc, release_date, creation_date,
        unnest(['title', 'duration_sec', 'reference_date', 'holder_id']) AS column_name,
        unnest(new_values) AS new_value, unnest(legacy_values) AS legacy_value
    FROM parity_rows
    WHERE side IS NULL
)
SELECT message_id, isrc, column_name, new_value, legacy_value,
    CASE WHEN new_value IS NOT DISTINCT FROM legacy_value THEN 'EQUAL'
        WHEN column_name = 'title'
            AND legacy_value = upper(replace(replace(new_value, 'ß', 'ss'), 'ﬁ', 'fi'))[:40]
            THEN 'TITLE_UPPER_CUT'
        WHEN column_name = 'duration_sec' AND regexp_full_match(legacy_value, ' *[+-]?[0-9]+ *')
            AND try_cast(legacy_value AS HUGEINT) = try_cast(new_value AS BIGINT) // 60 * 60
            THEN 'DURATION_IN_MINUTES'
        WHEN column_name = 'reference_date' AND legacy_value = creation_date AND new_value = release_date
            THEN 'LEGACY_PREFERS_CREATION'
        ELSE 'UNEXPLAINED' END AS verdict
FROM cells
