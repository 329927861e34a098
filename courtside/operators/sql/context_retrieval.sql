WITH notable AS (
    SELECT "partition", "offset", event_id,
           coalesce(player, '') || ' ' || coalesce(outcome, '') || ' ace ' || coalesce(CAST(ace_count AS VARCHAR), '')
           || ' ' || coalesce(tournament, '') || ' serve record history' AS query_text
    FROM serve_events
    WHERE outcome = 'ace' AND (ace_count IN (5, 10, 15, 20, 25) OR coalesce(speed_kmh, 0) >= 210)
),
texts AS (
    SELECT 'doc' AS kind, CAST(doc_id AS VARCHAR) AS id, text FROM knowledge_docs
    UNION ALL
    SELECT DISTINCT 'query', query_text, query_text FROM notable
),
vectors AS (
{hashed_vectors}
),
ranked AS (
    SELECT q.id AS query_text, CAST(d.id AS BIGINT) AS doc_id,
           row_number() OVER (
               PARTITION BY q.id
               ORDER BY list_reduce(list_transform(list_zip(q.vec, d.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])), lambda a, b: a + b, 0.0),
                        CAST(d.id AS BIGINT)) AS rnk
    FROM vectors q, vectors d
    WHERE q.kind = 'query' AND d.kind = 'doc'
),
contexts AS (
    SELECT r.query_text, list(r.doc_id ORDER BY r.rnk) AS doc_ids, string_agg(k.text, chr(10) || chr(10) ORDER BY r.rnk) AS context
    FROM ranked r JOIN knowledge_docs k ON k.doc_id = r.doc_id
    WHERE r.rnk <= 3
    GROUP BY r.query_text
)
SELECT n."partition", n."offset", n.event_id, coalesce(c.doc_ids, []) AS doc_ids, coalesce(c.context, '') AS context
FROM notable n LEFT JOIN contexts c ON c.query_text = n.query_text
