SELECT f.file_id, f.lot, coalesce(c.file_state, f.file_state) AS file_state, f.received_at,
    coalesce(c.changed_at, f.updated_at) AS updated_at, c.change_id IS NOT NULL AS merged
FROM file_index f
LEFT JOIN state_changes c ON c.file_id = f.file_id AND c.changed_at > f.updated_at
QUALIFY row_number() OVER (PARTITION BY f.file_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
