SELECT DISTINCT * FROM (
SELECT timezone('UTC', "timestamp") AS "timestamp", event_id,
       trim(commentary_text, ' ' || chr(9) || chr(10) || chr(13)) AS commentary_text,
       latency_ms, coalesce(model_name, 'llama3.2') AS model_name,
       coalesce(rag_docs_used, CAST(3 AS SMALLINT)) AS rag_docs_used
FROM commentary_log
WHERE "timestamp" IS NOT NULL AND commentary_text IS NOT NULL
  AND length(trim(commentary_text, ' ' || chr(9) || chr(10) || chr(13))) > 0
  AND coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
)
