-- uses: claims
WITH counted AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY isrc, holder_id, received_at ORDER BY file_id DESC, share_pct DESC
    ) = 1
), marked AS (
    SELECT *, share_pct IS DISTINCT FROM
        lag(share_pct) OVER (PARTITION BY isrc, holder_id ORDER BY received_at) AS opens
    FROM counted
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY isrc, holder_id ORDER BY received_at)::INTEGER AS period_no
    FROM marked
)
SELECT isrc, holder_id, period_no, share_pct, min(received_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY isrc, holder_id ORDER BY period_no) AS valid_to,
    arg_min(file_id, received_at) AS file_id, count(*) AS claims
FROM numbered
GROUP BY isrc, holder_id, period_no, share_pct
