-- Valid serve frames, one per (partition, offset), in the raw event table's shape.
SELECT "partition", "offset", "timestamp" AS "time", event_id, match_id, tournament, player, opponent, event_type, outcome,
       CASE is_first_serve WHEN 'true' THEN true WHEN 'false' THEN false END AS is_first_serve,
       speed_kmh, court_position, try_cast("set" AS SMALLINT) AS set_num, try_cast(game AS SMALLINT) AS game_num,
       point_score, ace_count
FROM serve_events
WHERE is_object AND "timestamp" IS NOT NULL AND coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
  AND match_id IS NOT NULL AND tournament IS NOT NULL AND player IS NOT NULL AND opponent IS NOT NULL
  AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
