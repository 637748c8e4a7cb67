"""DuckDB reference implementations of the queries that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH terms AS (
    SELECT vec_id,
           generate_subscripts(embedding, 1) AS term,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.weight * other.weight)::BIGINT AS score
    FROM terms AS query JOIN terms AS other USING (term)
    WHERE query.vec_id % 20 = 0 AND other.vec_id != query.vec_id
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""
