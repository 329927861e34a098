SELECT "time", event_id, race_id, circuit, driver, lap, lap_time_seconds, speed_kmh, tyre_temp_celsius, battery_pct,
       gap_to_leader_sec, drs_active
FROM ingested_laps
