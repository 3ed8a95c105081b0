-- uses: cell_verdicts
WITH findings AS (
    SELECT message_id, coalesce(side, 'PAIR') AS kind, NULL AS verdict
    FROM parity_rows WHERE side IS DISTINCT FROM 'ONLY_NEW'
    UNION ALL
    SELECT message_id, NULL, verdict FROM cell_verdicts
    UNION ALL
    SELECT nullif(message_id, ''), 'LEGACY_ROW', NULL FROM legacy_recordings
)
SELECT message_id, count(*) FILTER (kind = 'LEGACY_ROW') AS legacy_rows,
    count(*) FILTER (kind = 'ONLY_LEGACY') AS only_legacy,
    count(*) FILTER (kind = 'PAIR') AS common_rows,
    count(*) FILTER (verdict = 'EQUAL') AS equal_cells,
    count(*) FILTER (verdict NOT IN ('EQUAL', 'UNEXPLAINED')) AS explained_cells,
    count(*) FILTER (verdict = 'UNEXPLAINED') AS unexplained_cells
FROM findings
GROUP BY message_id
