WITH chosen AS (
    SELECT race_id FROM ingested_laps GROUP BY race_id ORDER BY count(*) DESC, race_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY lap, "time", driver, event_id, "partition", "offset") AS BIGINT) AS position,
       lap, "time", driver, event_id, lap_time_seconds, speed_kmh, tyre_temp_celsius, battery_pct,
       gap_to_leader_sec, drs_active
FROM ingested_laps
WHERE race_id = (SELECT race_id FROM chosen)
