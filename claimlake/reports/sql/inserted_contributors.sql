-- uses: load_outcomes, gold_contributors
-- The contributors that a load adds, without the ids that it is free to choose.
SELECT o.message_id, o.isrc, c.party_name, c.role_class
FROM load_outcomes o
JOIN gold_contributors c USING (file_id, isrc)
WHERE o.outcome = 'INSERTED'
