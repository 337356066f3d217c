WITH grid AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, coalesce(
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.components, offered.components)]), 0
    )::BIGINT AS score
    FROM grid asked JOIN grid offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
