WITH once AS (
    SELECT * FROM ingested_laps
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1
), placed AS (
    SELECT *, max(lap) OVER (PARTITION BY race_id, driver) AS top FROM once
), own AS (
    SELECT race_id, driver, max(lap) AS last_lap, avg(lap_time_seconds) AS mean_lap, min(lap_time_seconds) AS best_lap,
           min("time") FILTER (WHERE lap = top) AS reached
    FROM placed GROUP BY race_id, driver
), leaders AS (
    SELECT * FROM own QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY last_lap DESC, reached, driver) = 1
)
SELECT o.race_id, o.driver, o.last_lap, o.mean_lap, o.best_lap, l.driver, l.last_lap, l.mean_lap, l.best_lap
FROM own o JOIN leaders l USING (race_id)
