WITH g AS (
    SELECT match_id, player, opponent,
           CAST(count(*) AS BIGINT) AS total_serves,
           CAST(count(*) FILTER (WHERE outcome = 'ace') AS BIGINT) AS aces,
           sum(round(speed_kmh * 10)) / (10.0 * count(speed_kmh)) AS avg_serve_speed,
           round(CAST(count(*) FILTER (WHERE is_first_serve = 'true') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0, 1) AS first_serve_pct
    FROM serve_events
    WHERE match_id IS NOT NULL AND player IS NOT NULL AND opponent IS NOT NULL
    GROUP BY match_id, player, opponent
)
SELECT a.match_id, a.player, a.opponent, a.total_serves, a.aces, a.avg_serve_speed, a.first_serve_pct,
       b.total_serves AS opponent_total_serves, b.aces AS opponent_aces,
       b.avg_serve_speed AS opponent_avg_serve_speed, b.first_serve_pct AS opponent_first_serve_pct
FROM g a LEFT JOIN g b ON a.match_id = b.match_id AND b.player = a.opponent AND b.opponent = a.player
