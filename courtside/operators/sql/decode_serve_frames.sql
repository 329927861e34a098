SELECT "partition", "offset", event_id, "timestamp", match_id, tournament, player, opponent, event_type,
       outcome, is_first_serve, speed_kmh, court_position, "set", game, ace_count
FROM serve_events
