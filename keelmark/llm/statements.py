"""What some corpus queries return, stated a second time in DuckDB SQL so that tests can compare the two."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) END AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS level
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, sum(asking.level * other.level)::BIGINT AS score
    FROM components asking JOIN components other USING (term)
    WHERE asking.vec_id % 50 = 0 AND asking.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
