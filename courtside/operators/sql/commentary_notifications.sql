WITH first_frame AS (
    SELECT event_id, player FROM serve_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1
)
SELECT c.event_id, 'commentary_channel' AS channel, 'commentary' AS type, c.commentary_text AS text, f.player,
       strftime(timezone('UTC', c."timestamp"), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS "timestamp"
FROM commentary_log c LEFT JOIN first_frame f ON c.event_id = f.event_id
