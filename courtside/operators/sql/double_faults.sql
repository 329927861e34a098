SELECT "partition", "offset", event_id, "timestamp", match_id, player, opponent, speed_kmh, is_first_serve
FROM serve_events
WHERE outcome = 'fault' AND coalesce(is_first_serve <> 'true', true)
