-- uses: gated_recordings
WITH followed AS (
    SELECT *, coalesce(gate_reason, rule_reason) IS NULL AS is_accepted,
        isrc IN (SELECT isrc FROM registered_isrcs) AS is_registered,
        EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_id = g.file_id AND l.isrc = g.isrc) AS is_noted
    FROM gated_recordings g
)
SELECT lot, count(DISTINCT file_id) AS files, count(*) AS declared, count(gate_reason) AS quarantined,
    count(rule_reason) AS rejected, count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (is_accepted AND is_registered) AS flagged,
    count(*) FILTER (is_accepted AND is_noted) AS ledgered,
    ledgered / nullif(accepted, 0) AS ledgered_share
FROM followed
GROUP BY lot
