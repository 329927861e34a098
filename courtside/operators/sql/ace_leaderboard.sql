SELECT tournament, player, aces, CAST(rank() OVER (PARTITION BY tournament ORDER BY aces DESC) AS INTEGER) AS rank
FROM (
    SELECT tournament, player, CAST(count(*) AS BIGINT) AS aces
    FROM serve_events
    WHERE outcome = 'ace' AND tournament IS NOT NULL AND player IS NOT NULL
    GROUP BY tournament, player
)
