WITH receipts AS (
    SELECT DISTINCT change_id, file_id, changed_at AS received_at, changed_at + INTERVAL 24 HOUR AS due_at
    FROM state_changes
    WHERE file_state = 'RECEIVED'
)
SELECT r.*
FROM receipts r
ANTI JOIN state_changes c ON c.file_id = r.file_id AND c.file_state IN ('LOADED', 'QUARANTINED')
    AND c.changed_at BETWEEN r.received_at AND r.due_at
WHERE r.due_at < (SELECT max(changed_at) FROM state_changes)
