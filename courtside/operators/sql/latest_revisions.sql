-- The latest revision of each stored stats window.
SELECT window_start, window_end, player, match_id, avg_serve_speed, ace_count, total_serves,
       first_serves, first_serve_pct, momentum_score, batch_id
FROM stat_revisions
QUALIFY row_number() OVER (
    PARTITION BY window_start, player, match_id
    ORDER BY batch_id DESC NULLS LAST, total_serves DESC NULLS LAST, first_serves DESC NULLS LAST,
             ace_count DESC NULLS LAST, avg_serve_speed DESC NULLS LAST, (window_end IS NOT NULL) DESC,
             momentum_score DESC NULLS LAST, window_end DESC NULLS LAST, first_serve_pct DESC NULLS LAST
) = 1
