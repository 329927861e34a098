WITH batches AS (SELECT DISTINCT batch_id AS b FROM stat_revisions),
upto AS (
    SELECT b.b, r.*
    FROM batches b JOIN stat_revisions r ON r.batch_id <= b.b
),
latest AS (
    SELECT * FROM upto
    QUALIFY row_number() OVER (
        PARTITION BY b, window_start, player, match_id
        ORDER BY batch_id DESC NULLS LAST, total_serves DESC NULLS LAST, first_serves DESC NULLS LAST,
                 ace_count DESC NULLS LAST, avg_serve_speed DESC NULLS LAST, (window_end IS NOT NULL) DESC,
                 momentum_score DESC NULLS LAST, window_end DESC NULLS LAST, first_serve_pct DESC NULLS LAST) = 1
)
SELECT b AS batch_id, player, match_id, coalesce(round(avg_serve_speed, 1), 0.0) AS avg_serve_speed,
       coalesce(ace_count, 0) AS ace_count, coalesce(first_serve_pct, 0.0) AS first_serve_pct,
       strftime(timezone('UTC', window_start) + INTERVAL 2 MINUTE, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM latest
QUALIFY row_number() OVER (PARTITION BY b ORDER BY window_start DESC, player, match_id) = 1
