SELECT "timestamp" AS "time", event_id, race_id, circuit, driver, lap, lap_time_seconds, speed_kmh,
       tyre_temp_celsius, battery_pct, gap_to_leader_seconds AS gap_to_leader_sec, drs_active
FROM lap_events
WHERE is_object AND "timestamp" IS NOT NULL AND race_id IS NOT NULL AND circuit IS NOT NULL
  AND driver IS NOT NULL AND lap IS NOT NULL
  AND coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
