-- uses: gold
-- The load's decision on each row, without the ids that it is free to choose.
WITH offers AS (
    SELECT g.*, f.file_name, t.target_id AS prior_target_id,
        EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_id = g.file_id AND l.isrc = g.isrc) AS is_noted
    FROM gold g
    JOIN file_index f ON f.file_id = g.file_id AND f.file_state = 'RULED'
    LEFT JOIN target_keys t ON t.message_id = g.message_id AND t.isrc = g.isrc
)
SELECT file_id, message_id, resource_ref, isrc,
    CASE WHEN is_noted THEN 'SKIPPED'
        WHEN prior_target_id IS NOT NULL THEN 'RECOVERED'
        WHEN bool_or(NOT is_noted AND duration_sec IS NOT NULL) OVER earlier THEN 'RECOVERED'
        WHEN duration_sec IS NULL THEN 'FAILED'
        ELSE 'INSERTED' END AS outcome,
    prior_target_id
FROM offers
WINDOW earlier AS (
    PARTITION BY message_id, isrc ORDER BY duration_sec IS NULL, file_name, file_id, resource_ref NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
