WITH codes AS (
  SELECT vec_id, array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], '') AS code
  FROM embeddings WHERE len(embedding) > 0
), distances AS (
  SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id, hamming(q.code, c.code)::int AS distance
  FROM codes q JOIN codes c ON length(q.code) = length(c.code) WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::int AS rank,
  neighbour_id, distance
FROM distances QUALIFY rank <= 10
