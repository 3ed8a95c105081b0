-- Every declared recording with the gate's reason, the rules' reason, its seconds and its booked date.
WITH parsed AS (
    SELECT *,
        coalesce(regexp_full_match(duration_iso, 'PT([0-9]+H)?([0-9]+M)?([0-9]+(\.[0-9]+)?S)?')
            AND duration_iso <> 'PT', false) AS is_duration,
        floor(('0' || regexp_extract(duration_iso, '([0-9]+)H', 1))::DOUBLE * 3600
            + ('0' || regexp_extract(duration_iso, '([0-9]+)M', 1))::DOUBLE * 60
            + ('0' || regexp_extract(duration_iso, '([0-9]+(\.[0-9])?)[0-9]*S', 1))::DOUBLE + 0.5) AS seconds,
        CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
            AND try_cast(release_date[:10] AS DATE) IS NOT NULL THEN release_date[:10] END AS release_day,
        CASE WHEN regexp_matches(creation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND creation_date >= '0001'
            AND try_cast(creation_date[:10] AS DATE) IS NOT NULL THEN creation_date[:10] END AS creation_day
    FROM recordings
)
SELECT * EXCLUDE (seconds),
    CASE WHEN is_duration AND seconds <= 2147483647 THEN seconds::INTEGER END AS duration_sec,
    coalesce(release_day, creation_day) AS reference_date,
    CASE WHEN coalesce(title, '') = '' THEN 'TITLE_MISSING'
        WHEN length(title) > 100 THEN 'TITLE_TOO_LONG'
        WHEN NOT regexp_full_match(coalesce(isrc, ''), '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}') THEN 'ISRC_INVALID'
        WHEN NOT is_duration THEN 'DURATION_INVALID'
        WHEN coalesce(holder_id, '') = '' THEN 'NO_HOLDER' END AS gate_reason,
    CASE WHEN gate_reason IS NOT NULL THEN NULL
        WHEN holder_id = 'PA-9999' THEN 'TEST_RESOURCE'
        WHEN reference_date IS NULL THEN 'NO_DATE' END AS rule_reason
FROM parsed
