SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, player, match_id,
       avg_serve_speed, ace_count, total_serves, first_serves, first_serve_pct, momentum_score, batch_id
FROM latest_revisions
WHERE window_start > (SELECT max(window_start) FROM stat_revisions) - INTERVAL 3600 SECOND
