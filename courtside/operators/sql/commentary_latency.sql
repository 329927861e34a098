WITH served AS (
    SELECT event_id, arg_min("timestamp", ("partition", "offset")) AS served
    FROM serve_events
    WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY event_id
), delays AS (
    SELECT CAST(timezone('UTC', log."timestamp") AS DATE) AS day, log.model_name, log.latency_ms,
           (epoch_us(timezone('UTC', log."timestamp")) - epoch_us(s.served)) / 1000 AS delay_ms
    FROM commentary_log log LEFT JOIN served s ON log.event_id = s.event_id
)
SELECT day, model_name, count(*) AS sentences, count(delay_ms) AS timed,
       quantile_disc(delay_ms, 0.5) AS median_delay_ms, quantile_disc(delay_ms, 0.95) AS p95_delay_ms,
       quantile_disc(latency_ms, 0.5) AS median_latency_ms, quantile_disc(latency_ms, 0.95) AS p95_latency_ms
FROM delays
GROUP BY day, model_name
