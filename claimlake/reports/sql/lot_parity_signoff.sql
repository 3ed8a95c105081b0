-- uses: cell_verdicts
WITH findings AS (
    SELECT message_id, coalesce(side, 'PAIR') AS kind FROM parity_rows
    UNION ALL
    SELECT message_id, verdict FROM cell_verdicts
), lots AS (
    SELECT lot, count(*) FILTER (file_state NOT IN ('RULED', 'LOADED', 'QUARANTINED')) AS open_files
    FROM file_index
    GROUP BY lot
)
SELECT lot, open_files,
    count(*) FILTER (kind = 'PAIR') AS common_rows,
    count(*) FILTER (kind = 'UNEXPLAINED') AS unexplained_cells,
    count(*) FILTER (kind = 'ONLY_NEW') AS only_new,
    count(*) FILTER (kind = 'ONLY_LEGACY') AS only_legacy,
    CASE WHEN open_files > 0 THEN 'INCOMPLETE'
        WHEN unexplained_cells + only_new + only_legacy > 0 THEN 'FAILED'
        ELSE 'PASSED' END AS verdict
FROM lots
LEFT JOIN (SELECT DISTINCT lot, message_id FROM messages) USING (lot)
LEFT JOIN findings USING (message_id)
GROUP BY lot, open_files
