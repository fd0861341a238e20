"""DuckDB SQL reference implementation of the similarity join, which compares all shingles for an exact result."""

SIMILARITY_CLASSES = r"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words),
sized AS (SELECT doc_id, coalesce(shingle, '') AS shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id)
SELECT doc_id, min(other_id) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reachable.doc_id) AS n_links
FROM reachable GROUP BY doc_id
"""
