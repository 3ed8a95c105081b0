-- uses: gated_recordings
WITH sent AS (
    SELECT m.*, g.lot IS NOT NULL AS is_recording, gate_reason, rule_reason,
        coalesce(gate_reason, rule_reason) AS reason,
        count(reason) OVER (PARTITION BY sender_id, reason) AS frequency
    FROM messages m
    LEFT JOIN gated_recordings g USING (file_id)
)
SELECT sender_id, count(DISTINCT file_id) AS files, count(DISTINCT message_id) AS message_ids,
    count(*) FILTER (is_recording) AS declared, count(gate_reason) AS quarantined,
    count(rule_reason) AS rejected, declared - quarantined - rejected AS accepted,
    accepted / nullif(declared, 0) AS accepted_share,
    first(reason ORDER BY frequency DESC, reason) AS top_reason
FROM sent
GROUP BY sender_id
