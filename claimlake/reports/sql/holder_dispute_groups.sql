-- uses: overclaimed_isrcs
WITH RECURSIVE stakes AS (
    SELECT isrc, holder_id FROM upsert_current_claims JOIN overclaimed_isrcs USING (isrc) WHERE holders > 1
), links AS (
    SELECT DISTINCT a.holder_id, b.holder_id AS other FROM stakes a JOIN stakes b USING (isrc)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.holder_id, l.other FROM reachable r JOIN links l ON l.holder_id = r.other
), grouped AS (
    SELECT *
    FROM stakes
    JOIN (SELECT holder_id, min(other) AS group_id FROM reachable GROUP BY holder_id) USING (holder_id)
)
SELECT DISTINCT holder_id, group_id,
    count(DISTINCT holder_id) OVER (PARTITION BY group_id) AS group_holders,
    count(DISTINCT isrc) OVER (PARTITION BY group_id) AS group_isrcs,
    count(*) OVER (PARTITION BY holder_id) AS own_isrcs
FROM grouped
