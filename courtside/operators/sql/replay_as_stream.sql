SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY "time", event_id, "partition", "offset") AS position,
       "time", event_id, tournament, player, opponent, event_type, outcome, is_first_serve, speed_kmh,
       court_position, set_num, game_num, point_score, ace_count
FROM archived_serves
