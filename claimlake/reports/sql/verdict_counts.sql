-- uses: cell_verdicts
-- The ranking of the difference families, without their descriptions.
SELECT column_name, verdict, count(*) AS cells,
    cells / sum(cells) OVER (PARTITION BY column_name) AS cell_share,
    CASE WHEN verdict NOT IN ('EQUAL', 'UNEXPLAINED') THEN row_number() OVER (
        PARTITION BY verdict IN ('EQUAL', 'UNEXPLAINED') ORDER BY cells DESC, verdict
    )::INTEGER END AS family_rank
FROM cell_verdicts
GROUP BY column_name, verdict
