WITH finishes AS (
    SELECT race_id, lap, driver, min("timestamp") AS finished
    FROM lap_events
    WHERE is_object AND "timestamp" IS NOT NULL AND race_id IS NOT NULL AND circuit IS NOT NULL
      AND driver IS NOT NULL AND lap IS NOT NULL
      AND coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
    GROUP BY ALL
),
placed AS (
    SELECT f.race_id, f.lap, f.driver, f.finished, 1 + count(*) FILTER (other.finished < f.finished) AS position,
           (epoch_us(f.finished) - epoch_us(min(other.finished))) / 1e6 AS gap_seconds
    FROM finishes f JOIN finishes other ON f.race_id = other.race_id AND f.lap = other.lap
    GROUP BY f.race_id, f.lap, f.driver, f.finished
)
SELECT p.race_id, p.lap, p.driver, p.finished, p.position, p.gap_seconds, before.position - p.position AS places_gained
FROM placed p LEFT JOIN placed before
  ON before.race_id = p.race_id AND before.driver = p.driver AND before.lap = p.lap - 1
