"""Reference implementations of some of the queries in DuckDB SQL. The tests compare query results against them."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE length = 50 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM docs WHERE len(words) > 0),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
