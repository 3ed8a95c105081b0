-- uses: cell_verdicts
WITH differences AS (
    SELECT * EXCLUDE (verdict) FROM cell_verdicts WHERE verdict = 'UNEXPLAINED'
    UNION ALL
    SELECT message_id, isrc, 'presence', side, '' FROM parity_rows WHERE side IS NOT NULL
)
SELECT row_number() OVER (
    ORDER BY message_id NULLS FIRST, isrc NULLS FIRST, column_name, new_value NULLS FIRST,
        legacy_value NULLS FIRST
) AS line_no, *
FROM differences
