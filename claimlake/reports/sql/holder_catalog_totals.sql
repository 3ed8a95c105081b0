-- uses: gold_recordings
SELECT CASE grouping(holder_id, reference_year) WHEN 0 THEN 'YEAR' WHEN 1 THEN 'HOLDER' ELSE 'ALL' END
        AS grain,
    holder_id, reference_year, count(*) AS row_count, count(DISTINCT isrc) AS isrcs, count(flags) AS flagged,
    coalesce(sum(duration_sec), 0)::BIGINT AS total_sec
FROM (SELECT *, reference_date[:4]::INTEGER AS reference_year FROM gold_recordings)
GROUP BY ROLLUP (holder_id, reference_year)
HAVING count(*) > 0
