-- uses: gold
SELECT lot, file_id, message_id, resource_ref, isrc, title, duration_sec, reference_date, holder_id,
    share_pct,
    CASE WHEN isrc IN (SELECT isrc FROM registered_isrcs) THEN 'ISRC_ALREADY_REGISTERED' END AS flags
FROM gold
