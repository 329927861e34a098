SELECT "partition", "offset", event_id, "timestamp", match_id, player, speed_kmh,
       avg(speed_kmh) OVER (
           PARTITION BY match_id, player ORDER BY "timestamp", event_id, "partition", "offset"
           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_speed
FROM serve_events
WHERE event_type = 'serve' AND "timestamp" IS NOT NULL AND match_id IS NOT NULL AND player IS NOT NULL
