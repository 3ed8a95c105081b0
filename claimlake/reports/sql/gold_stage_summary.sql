-- uses: gold_recordings, gold_rejections
WITH waiting AS (SELECT file_id FROM file_index WHERE file_state = 'PARSED')
SELECT 'ACCEPTED' AS section, 'loadable' AS metric, count(*) AS amount
FROM gold_recordings JOIN waiting USING (file_id)
UNION ALL
SELECT 'REJECTED', reason, count(*)
FROM gold_rejections JOIN waiting USING (file_id) GROUP BY reason
UNION ALL
SELECT 'FLAGGED', flags, count(*)
FROM gold_recordings JOIN waiting USING (file_id) WHERE flags IS NOT NULL GROUP BY flags
