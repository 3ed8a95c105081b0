-- uses: load_outcomes
WITH counted AS (
    SELECT file_id, lot,
        count(*) FILTER (outcome = 'SKIPPED') AS skipped,
        count(*) FILTER (outcome = 'INSERTED') AS inserted,
        count(*) FILTER (outcome = 'RECOVERED') AS recovered,
        count(*) FILTER (outcome = 'FAILED') AS failed
    FROM file_index
    LEFT JOIN load_outcomes USING (file_id)
    WHERE file_state = 'RULED'
    GROUP BY ALL
)
SELECT c.*,
    CASE WHEN failed = 0 THEN 'LOADED' ELSE 'RULED' END AS new_state,
    CASE WHEN failed = 0 THEN coalesce(message_id, '') END AS control_message_id
FROM counted c
LEFT JOIN messages USING (file_id)
