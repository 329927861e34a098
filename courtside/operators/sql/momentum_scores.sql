SELECT window_start, window_end, player, match_id,
       sum(w * s) / sum(w) AS momentum_score
FROM (
    SELECT window_start, window_end, player, match_id,
           CASE WHEN outcome IN ('ace', 'winner') THEN 1.0 WHEN outcome IN ('fault', 'error') THEN -1.0 ELSE 0.0 END AS s,
           pow(0.5, (CAST(epoch_us(window_end) - epoch_us("timestamp") AS DOUBLE) / 1000000.0) / 30.0) AS w
    FROM windowed_serves
)
GROUP BY window_start, window_end, player, match_id
