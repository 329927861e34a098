WITH indexed AS (
    SELECT doc_id, CAST(embedding AS DOUBLE[]) AS vec FROM knowledge_docs WHERE embedding IS NOT NULL
)
SELECT doc_id, CAST(rnk AS INTEGER) AS rank, neighbour_id, distance
FROM (
    SELECT a.doc_id, b.doc_id AS neighbour_id,
           list_reduce(list_transform(list_zip(a.vec, b.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])), lambda x, y: x + y, 0.0) AS distance,
           row_number() OVER (
               PARTITION BY a.doc_id
               ORDER BY list_reduce(list_transform(list_zip(a.vec, b.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])), lambda x, y: x + y, 0.0),
                        b.doc_id) AS rnk
    FROM indexed a, indexed b
    WHERE a.doc_id <> b.doc_id
)
WHERE rnk <= 3
