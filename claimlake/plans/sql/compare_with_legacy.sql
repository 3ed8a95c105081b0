-- uses: cell_verdicts
WITH counted AS (
    SELECT (SELECT count(*) FROM parity_rows WHERE side IS NULL) AS common_rows,
        (SELECT count(*) FROM parity_rows WHERE side = 'ONLY_NEW') AS only_new,
        (SELECT count(*) FROM parity_rows WHERE side = 'ONLY_LEGACY') AS only_legacy,
        count(*) AS cells,
        count(*) FILTER (verdict = 'EQUAL') AS equal_cells,
        count(*) FILTER (verdict NOT IN ('EQUAL', 'UNEXPLAINED')) AS explained_cells,
        count(*) FILTER (verdict = 'UNEXPLAINED') AS unexplained_cells
    FROM cell_verdicts
)
SELECT *, unexplained_cells + only_new + only_legacy = 0 AS ok FROM counted
