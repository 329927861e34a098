SELECT "time", event_id, match_id, tournament, player, opponent, event_type, outcome, is_first_serve, speed_kmh,
       court_position, set_num, game_num, point_score, ace_count
FROM archived_serves
