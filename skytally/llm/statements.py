"""Brute-force DuckDB reference SQL for some of the corpus queries. Not intended to run at scale."""

URL_VERDICTS = """
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located page
LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rules.host || rules.path) DESC) = 1
"""

NEAREST_SIGN_CODES = """
WITH coded AS (
    SELECT DISTINCT vec_id,
           array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], '') AS signs
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
), compared AS (
    SELECT query.vec_id AS query_id, other.vec_id, hamming(query.signs, other.signs)::INTEGER AS distance
    FROM coded query JOIN coded other ON length(query.signs) = length(other.signs)
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
       vec_id, distance
FROM compared
QUALIFY rank <= 10
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached (vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON reached.other_id = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
"""
