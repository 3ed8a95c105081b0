-- uses: gated_recordings
SELECT duration_iso, count(*) AS row_count, is_duration AS is_valid, duration_sec,
    duration_sec // 60 * 60 AS whole_minute_sec
FROM gated_recordings
GROUP BY ALL
