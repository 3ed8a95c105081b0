-- uses: gold_contributors
WITH names AS (
    SELECT DISTINCT isrc, party_name, role_class FROM gold_contributors WHERE party_name <> ''
)
SELECT isrc, files,
    coalesce(list(party_name ORDER BY party_name) FILTER (role_class = 'AUTHOR'), []) AS authors,
    coalesce(list(party_name ORDER BY party_name) FILTER (role_class = 'PERFORMER'), []) AS performers,
    coalesce(list(party_name ORDER BY party_name) FILTER (role_class = 'PRODUCER'), []) AS producers,
    coalesce(list(party_name ORDER BY party_name) FILTER (role_class = 'OTHER'), []) AS other_names,
    len(authors) > 0 AND len(performers) > 0 AS is_complete
FROM (SELECT isrc, count(DISTINCT file_id) AS files FROM gold GROUP BY isrc)
LEFT JOIN names USING (isrc)
GROUP BY isrc, files
