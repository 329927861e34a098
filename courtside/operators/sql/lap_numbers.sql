SELECT "partition", "offset", event_id, "timestamp", race_id, driver, lap AS sender_lap,
       CAST(row_number() OVER (PARTITION BY race_id, driver ORDER BY "timestamp", event_id, "partition", "offset") AS BIGINT) AS lap_number
FROM lap_events
WHERE "timestamp" IS NOT NULL AND race_id IS NOT NULL AND driver IS NOT NULL
