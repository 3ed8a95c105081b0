-- uses: raw_archive_integrity, ledger_gaps, return_integrity
SELECT problem AS gap, file_id AS subject, 1::BIGINT AS amount
FROM raw_archive_integrity WHERE problem <> 'NOT_INDEXED'
UNION ALL
SELECT 'STUCK', file_id, 1 FROM file_index WHERE file_state NOT IN ('LOADED', 'QUARANTINED')
UNION ALL
SELECT 'NO_DESTINATION', 'ALL', count(*)
FROM silver
WHERE resource_ref IS NULL
    OR file_id NOT IN (SELECT file_id FROM file_index WHERE file_state IN ('RULED', 'LOADED'))
HAVING count(*) > 0
UNION ALL
SELECT gap, 'ALL', sum(row_count)::BIGINT FROM ledger_gaps WHERE gap = 'NOT_IN_LEDGER' GROUP BY gap
UNION ALL
SELECT gap, 'ALL', count(DISTINCT target_id) FROM ledger_gaps WHERE gap LIKE 'ONLY%' GROUP BY gap
UNION ALL
SELECT problem, file_id, 1 FROM return_integrity
