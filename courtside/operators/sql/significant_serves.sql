SELECT "partition", "offset", event_id, "timestamp", match_id, tournament, player, opponent, outcome, ace_count, speed_kmh
FROM serve_events
WHERE outcome = 'ace' AND (ace_count IN (5, 10, 15, 20, 25) OR coalesce(speed_kmh, 0) >= 210)
