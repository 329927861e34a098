SELECT "partition", "offset", event_id, "timestamp", race_id, circuit, driver, lap, lap_time_seconds, speed_kmh,
       tyre_temp_celsius, battery_pct, gap_to_leader_seconds, drs_active
FROM lap_events
