WITH chosen AS (
    SELECT driver FROM ingested_laps GROUP BY driver ORDER BY count(*) DESC, driver LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY "time" DESC, event_id, "partition", "offset") AS BIGINT) AS position,
       "time", event_id, race_id, circuit, lap, lap_time_seconds, speed_kmh, tyre_temp_celsius, battery_pct,
       gap_to_leader_sec, drs_active
FROM ingested_laps
WHERE driver = (SELECT driver FROM chosen)
