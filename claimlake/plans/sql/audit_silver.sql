-- uses: silver
SELECT 'SILVER' AS section,
    unnest(['recordings', 'lots', 'no_release_date', 'no_creation_date', 'isrc_off_pattern', 'isrc_repeated'])
        AS metric,
    unnest([
        count(*),
        count(DISTINCT lot),
        sum((release_date IS NULL)::INTEGER),
        sum((creation_date IS NULL)::INTEGER),
        sum((NOT regexp_full_match(coalesce(isrc, ''), '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}'))::INTEGER),
        count(isrc) - count(DISTINCT isrc)
    ])::BIGINT AS amount
FROM silver
UNION ALL
SELECT 'QUARANTINE', gate_reason, count(*) FROM gated_recordings WHERE gate_reason IS NOT NULL GROUP BY ALL
