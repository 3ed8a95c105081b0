-- uses: silver
SELECT c.*
FROM contributors c
SEMI JOIN silver s ON s.file_id = c.file_id AND s.resource_ref IS NOT DISTINCT FROM c.resource_ref
