WITH p AS (SELECT max("timestamp") + INTERVAL 20 DAY AS as_of FROM serve_frames)
SELECT 'serve_frames' AS table_name,
       CAST(count(*) FILTER (WHERE "timestamp" >= (SELECT as_of FROM p) - INTERVAL 90 DAY) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce("timestamp" >= (SELECT as_of FROM p) - INTERVAL 90 DAY, false)) AS BIGINT) AS dropped_rows
FROM serve_frames
UNION ALL
SELECT 'lap_frames',
       count(*) FILTER (WHERE "timestamp" >= (SELECT as_of FROM p) - INTERVAL 90 DAY),
       count(*) FILTER (WHERE NOT coalesce("timestamp" >= (SELECT as_of FROM p) - INTERVAL 90 DAY, false))
FROM lap_frames
UNION ALL
SELECT 'stat_revisions',
       count(*) FILTER (WHERE window_start >= (SELECT as_of FROM p) - INTERVAL 30 DAY),
       count(*) FILTER (WHERE NOT coalesce(window_start >= (SELECT as_of FROM p) - INTERVAL 30 DAY, false))
FROM stat_revisions
UNION ALL
SELECT 'heartbeats',
       count(*) FILTER (WHERE "time" >= (SELECT as_of FROM p) - INTERVAL 7 DAY),
       count(*) FILTER (WHERE NOT coalesce("time" >= (SELECT as_of FROM p) - INTERVAL 7 DAY, false))
FROM heartbeats
UNION ALL
SELECT 'commentary_log', count(*), 0 FROM commentary_log
