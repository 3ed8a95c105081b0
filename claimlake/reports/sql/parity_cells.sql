-- uses: cell_verdicts
SELECT * EXCLUDE (verdict), nullif(verdict, 'UNEXPLAINED') AS family
FROM cell_verdicts
WHERE verdict <> 'EQUAL'
