"""DuckDB SQL equivalents of the ``jobs`` that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
                 WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
           FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

HARD_NEGATIVES = """
WITH vectors AS (SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
                 WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS same_label,
                  list_inner_product(a.vector, v.vector)::BIGINT AS score
           FROM vectors a JOIN vectors v ON a.vec_id != v.vec_id WHERE a.vec_id % 100 = 0),
positives AS (SELECT *, (row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id))::INT AS positive_rank
              FROM scores WHERE same_label QUALIFY positive_rank <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_rank ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score, positive_rank
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""
