WITH chosen AS (
    SELECT match_id FROM archived_serves GROUP BY match_id ORDER BY count(*) DESC, match_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY "time", event_id, "partition", "offset") AS BIGINT) AS position,
       "time", event_id, player, opponent, event_type, outcome, is_first_serve, speed_kmh, set_num, game_num, ace_count
FROM archived_serves
WHERE match_id = (SELECT match_id FROM chosen)
