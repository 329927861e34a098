SELECT window_start, window_end, player, match_id,
       sum(round(speed_kmh * 10)) / (10.0 * count(speed_kmh)) AS avg_serve_speed,
       CAST(count(*) FILTER (WHERE outcome = 'ace') AS BIGINT) AS ace_count,
       CAST(count(*) AS BIGINT) AS total_serves,
       CAST(count(*) FILTER (WHERE is_first_serve = 'true') AS BIGINT) AS first_serves,
       round(CAST(count(*) FILTER (WHERE is_first_serve = 'true') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0, 1) AS first_serve_pct
FROM windowed_serves
GROUP BY window_start, window_end, player, match_id
