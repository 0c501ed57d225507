"""All-pairs DuckDB reference queries for the corpus jobs that have exactly defined results."""

from feedgauge.llm import settings

_FINITE_VECTORS = """
vectors AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)"""

_CONNECTED_COMPONENTS = """
reach AS (
    SELECT id, id AS other FROM links
    UNION
    SELECT links.id, reach.other FROM links JOIN reach ON links.other = reach.id
),
classes AS (
    FROM (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
    JOIN (SELECT id, count(*) AS n_links FROM links GROUP BY id) USING (id)
)"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE {_FINITE_VECTORS},
directed AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM vectors WHERE norm > 0),
links AS (
    SELECT a.id, b.id AS other FROM directed AS a JOIN directed AS b ON a.id != b.id
    WHERE list_dot_product(a.vector, b.vector) / (a.norm * b.norm) >= 0.95
),
{_CONNECTED_COMPONENTS}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
       coalesce(component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN classes ON id = vec_id
"""

LARGEST_INNER_PRODUCTS = f"""
WITH {_FINITE_VECTORS},
whole AS (
    SELECT id, list_transform(vector, lambda x: floor({settings.QUANTIZATION} * x)) AS vector
    FROM vectors
),
scores AS (
    SELECT a.id AS query_id, b.id AS vec_id, list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM whole AS a JOIN whole AS b ON a.id != b.id WHERE a.id % {settings.QUERY_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= {settings.NEIGHBOURS}
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM texts),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM words QUALIFY place = 0 OR place + 4 <= n
),
sets AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other FROM sets AS a JOIN sets AS b USING (shingle) WHERE a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(n_links, 0) AS n_links
FROM documents
LEFT JOIN (SELECT DISTINCT id, size FROM sets) AS sizes ON sizes.id = doc_id
LEFT JOIN classes ON classes.id = doc_id
"""
