SELECT window_start, player, match_id, momentum_score, previous_momentum, momentum_score - previous_momentum AS change
FROM (
    SELECT window_start, player, match_id, momentum_score,
           lag(momentum_score) OVER (PARTITION BY player, match_id ORDER BY window_start) AS previous_momentum
    FROM (
        SELECT window_start, player, match_id,
               sum(w * s) / sum(w) AS momentum_score
        FROM (
            SELECT window_start, window_end, player, match_id,
                   CASE WHEN outcome IN ('ace', 'winner') THEN 1.0 WHEN outcome IN ('fault', 'error') THEN -1.0 ELSE 0.0 END AS s,
                   pow(0.5, (CAST(epoch_us(window_end) - epoch_us("timestamp") AS DOUBLE) / 1000000.0) / 30.0) AS w
            FROM windowed_serves
            WHERE player IS NOT NULL AND match_id IS NOT NULL
        )
        GROUP BY window_start, player, match_id
    )
)
WHERE previous_momentum IS NOT NULL AND abs(momentum_score - previous_momentum) >= 0.5
