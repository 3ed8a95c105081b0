-- uses: gold
SELECT g.lot, g.file_id, g.message_id, g.isrc, c.party_name,
    CASE WHEN party_role IN ('Composer', 'Lyricist', 'ComposerLyricist') THEN 'AUTHOR'
        WHEN party_role IN ('MainArtist', 'FeaturedArtist') THEN 'PERFORMER'
        WHEN party_role = 'Producer' THEN 'PRODUCER'
        ELSE 'OTHER' END AS role_class
FROM gold g
JOIN contributors c ON c.file_id = g.file_id AND c.resource_ref IS NOT DISTINCT FROM g.resource_ref
