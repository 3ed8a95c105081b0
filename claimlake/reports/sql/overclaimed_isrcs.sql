-- uses: upsert_current_claims
SELECT isrc, sum(share_pct) AS total_share, count(*) AS holders,
    first(holder_id ORDER BY share_pct DESC, holder_id) AS top_holder_id, max(share_pct) AS top_share,
    coalesce(isrc IN (SELECT isrc FROM registered_isrcs), false) AS is_registered
FROM upsert_current_claims
GROUP BY isrc
HAVING sum(share_pct) > 100.005
