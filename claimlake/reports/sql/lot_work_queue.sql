SELECT lot, file_state, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    min(updated_at) AS oldest_update,
    CASE file_state WHEN 'RECEIVED' THEN 'PARSE' WHEN 'PARSED' THEN 'RULES' WHEN 'RULED' THEN 'LOAD' END
        AS next_stage,
    lot NOT IN (SELECT lot FROM file_index WHERE file_state NOT IN ('LOADED', 'QUARANTINED')) AS lot_done
FROM file_index
GROUP BY lot, file_state
