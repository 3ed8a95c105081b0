SELECT file_id, file_state, change_id, changed_at, min(changed_at) OVER per_file AS first_changed_at,
    count(*) OVER per_file AS changes, count(*) FILTER (file_state = 'RECEIVED') OVER per_file AS receipts
FROM (SELECT DISTINCT * FROM state_changes)
WINDOW per_file AS (PARTITION BY file_id)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY changed_at DESC, change_id DESC) = 1
