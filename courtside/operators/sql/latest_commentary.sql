SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, event_id, commentary_text, latency_ms DESC NULLS LAST) AS INTEGER) AS position,
       timezone('UTC', "timestamp") AS "timestamp", event_id, commentary_text, latency_ms
FROM commentary_log
QUALIFY position <= 10
