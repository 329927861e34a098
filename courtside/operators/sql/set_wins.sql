SELECT "partition", "offset", event_id, "timestamp", match_id, player, opponent, "set"
FROM serve_events
WHERE event_type = 'set_end'
