SELECT "partition", "offset", event_id,
       coalesce(player, '') || ' ' || coalesce(outcome, '') || ' ace ' || coalesce(CAST(ace_count AS VARCHAR), '')
       || ' ' || coalesce(tournament, '') || ' serve record history' AS query_text
FROM serve_events
WHERE outcome = 'ace' AND (ace_count IN (5, 10, 15, 20, 25) OR coalesce(speed_kmh, 0) >= 210)
