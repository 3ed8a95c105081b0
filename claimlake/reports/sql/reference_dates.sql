-- uses: gated_recordings
SELECT release_date, creation_date, count(*) AS row_count, reference_date,
    CASE WHEN release_day IS NOT NULL THEN 'RELEASE'
        WHEN creation_day IS NOT NULL THEN 'CREATION'
        ELSE 'NONE' END AS taken_from
FROM gated_recordings
GROUP BY ALL
