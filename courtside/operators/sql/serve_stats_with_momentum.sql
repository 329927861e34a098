SELECT window_start, window_end, player, match_id,
       sum(round(speed_kmh * 10)) / (10.0 * count(speed_kmh)) AS avg_serve_speed,
       CAST(count(*) FILTER (WHERE outcome = 'ace') AS INTEGER) AS ace_count,
       CAST(count(*) AS INTEGER) AS total_serves,
       CAST(count(*) FILTER (WHERE is_first_serve = 'true') AS INTEGER) AS first_serves,
       round(CAST(count(*) FILTER (WHERE is_first_serve = 'true') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0, 1) AS first_serve_pct,
       sum(w * s) / sum(w) AS momentum_score
FROM (
    SELECT *,
           CASE WHEN outcome IN ('ace', 'winner') THEN 1.0 WHEN outcome IN ('fault', 'error') THEN -1.0 ELSE 0.0 END AS s,
           pow(0.5, (CAST(epoch_us(window_end) - epoch_us("timestamp") AS DOUBLE) / 1000000.0) / 30.0) AS w
    FROM windowed_serves
)
GROUP BY window_start, window_end, player, match_id
