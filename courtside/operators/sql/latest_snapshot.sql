SELECT player, match_id, coalesce(round(avg_serve_speed, 1), 0.0) AS avg_serve_speed,
       coalesce(ace_count, 0) AS ace_count, coalesce(first_serve_pct, 0.0) AS first_serve_pct,
       strftime(timezone('UTC', window_start) + INTERVAL 2 MINUTE, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM latest_revisions
ORDER BY window_start DESC, player, match_id
LIMIT 1
