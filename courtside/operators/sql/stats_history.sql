SELECT make_timestamp(CAST(floor(epoch_us(window_start) / 5000000) AS BIGINT) * 5000000) AS bucket, player,
       avg(avg_serve_speed) AS avg_speed, CAST(sum(ace_count) AS BIGINT) AS aces
FROM latest_revisions
WHERE window_start > (SELECT max(window_start) FROM stat_revisions) - INTERVAL 3600 SECOND
GROUP BY ALL
ORDER BY bucket, player
