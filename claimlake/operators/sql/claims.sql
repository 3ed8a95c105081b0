-- uses: gold
SELECT isrc, holder_id, share_pct, file_id, received_at
FROM gold
JOIN file_index USING (file_id)
WHERE isfinite(share_pct)
