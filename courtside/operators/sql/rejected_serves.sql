SELECT "partition", "offset", value_text, reasons
FROM (
    SELECT "partition", "offset", value_text,
           CASE WHEN NOT is_object THEN ['invalid_json']
                ELSE list_sort(list_filter([
                    CASE WHEN NOT coalesce(regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_event_id' END,
                    CASE WHEN event_type IS NULL THEN 'null_event_type' END,
                    CASE WHEN match_id IS NULL THEN 'null_match_id' END,
                    CASE WHEN opponent IS NULL THEN 'null_opponent' END,
                    CASE WHEN player IS NULL THEN 'null_player' END,
                    CASE WHEN "timestamp" IS NULL THEN 'null_time' END,
                    CASE WHEN tournament IS NULL THEN 'null_tournament' END
                ], lambda x: x IS NOT NULL)) END AS reasons
    FROM serve_events
)
WHERE len(reasons) > 0
