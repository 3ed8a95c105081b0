-- uses: gold, gold_contributors
WITH files AS (
    SELECT DISTINCT target_id, message_id, isrc, file_id
    FROM target_keys JOIN gold USING (message_id, isrc)
    WHERE duration_sec IS NOT NULL
), per_file AS (
    SELECT target_id, party_name, role_class, f.message_id, isrc, file_id, count(*) AS times
    FROM files f JOIN gold_contributors USING (file_id, isrc)
    GROUP BY ALL
), owed AS (
    SELECT target_id, party_name, role_class, message_id, isrc, min(times) AS stored_after, count(*) AS agreeing
    FROM per_file
    GROUP BY ALL
), counted AS (
    SELECT o.*, count(c.target_id) AS stored_before
    FROM owed o
    LEFT JOIN target_contributors c ON c.target_id = o.target_id
        AND c.party_name IS NOT DISTINCT FROM o.party_name AND c.role_class = o.role_class
    WHERE agreeing = (SELECT count(*) FROM files f WHERE f.target_id = o.target_id)
    GROUP BY ALL
)
SELECT target_id, party_name, role_class, message_id, isrc, stored_before, stored_after
FROM counted WHERE stored_before < stored_after
