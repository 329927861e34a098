WITH chosen AS (
    SELECT player FROM stat_revisions GROUP BY player ORDER BY count(*) DESC, player LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, match_id) AS INTEGER) AS position,
       timezone('UTC', window_start) AS window_start, match_id, avg_serve_speed, ace_count, first_serve_pct
FROM latest_revisions
WHERE player = (SELECT player FROM chosen)
QUALIFY position <= 100
