-- uses: gold
WITH RECURSIVE links AS (
    SELECT DISTINCT a.isrc, b.isrc AS other FROM gold a JOIN gold b USING (holder_id, title, duration_sec)
), reachable AS (
    SELECT isrc, isrc AS other FROM gold
    UNION
    SELECT r.isrc, l.other FROM reachable r JOIN links l ON l.isrc = r.other
)
SELECT isrc, min(other) AS canonical_isrc, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reachable
GROUP BY isrc
