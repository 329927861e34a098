SELECT "partition", "offset", event_id, "timestamp", match_id, player, outcome,
       CAST(sum(CASE WHEN outcome = 'ace' THEN 1 ELSE 0 END) OVER (
           PARTITION BY match_id, player ORDER BY "timestamp", event_id, "partition", "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_aces
FROM serve_events
WHERE "timestamp" IS NOT NULL AND match_id IS NOT NULL AND player IS NOT NULL
