SELECT DISTINCT batch_id, 'stats_updated' AS channel, '1' AS payload FROM stat_revisions
