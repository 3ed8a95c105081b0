-- uses: claims
SELECT isrc, holder_id, share_pct, file_id,
    min(received_at) OVER (PARTITION BY isrc, holder_id) AS first_received_at, received_at AS last_received_at
FROM claims
QUALIFY row_number() OVER (
    PARTITION BY isrc, holder_id ORDER BY received_at DESC, file_id DESC, share_pct DESC
) = 1
