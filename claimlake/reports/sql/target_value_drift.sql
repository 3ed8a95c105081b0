-- uses: gold_recordings, gold_contributors
WITH stored_people AS (
    SELECT target_id, list_sort(list(to_json([party_name, role_class])::VARCHAR)) AS people
    FROM target_contributors GROUP BY target_id
), gold_people AS (
    SELECT file_id, isrc, list_sort(list(to_json([party_name, role_class])::VARCHAR)) AS people
    FROM gold_contributors GROUP BY file_id, isrc
), sides AS (
    SELECT * FROM target_values LEFT JOIN stored_people USING (target_id)
    UNION ALL BY NAME
    SELECT * FROM gold_recordings LEFT JOIN gold_people USING (file_id, isrc)
), cells AS (
    SELECT target_id, message_id, isrc, people,
        unnest(['title', 'reference_date', 'holder_id', 'flags', 'duration_sec', 'share_pct', 'contributors']) AS field,
        unnest([title, reference_date, holder_id, flags, NULL, NULL, NULL]) AS words,
        unnest([NULL, NULL, NULL, NULL, duration_sec::DOUBLE, share_pct, coalesce(len(people), 0)::DOUBLE]) AS amount
    FROM sides
)
SELECT s.target_id, field, message_id, isrc, min(s.words) AS stored_text, min(g.words) AS gold_text,
    min(s.amount) AS stored_number, min(g.amount) AS gold_number
FROM cells s JOIN cells g USING (message_id, isrc, field)
WHERE s.target_id IS NOT NULL AND g.target_id IS NULL
GROUP BY s.target_id, field, message_id, isrc
HAVING NOT bool_or(
    s.words IS NOT DISTINCT FROM g.words AND s.amount IS NOT DISTINCT FROM g.amount
    AND (field <> 'contributors' OR s.people IS NOT DISTINCT FROM g.people)
)
UNION ALL
SELECT target_id, 'NO_GOLD', message_id, isrc, NULL, NULL, NULL, NULL
FROM target_values ANTI JOIN gold_recordings USING (message_id, isrc)
