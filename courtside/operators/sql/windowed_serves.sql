-- Each timed serve event in each of its four 2-minute windows sliding by 30 seconds.
SELECT e.*,
       make_timestamp((CAST(floor(epoch_us(e."timestamp") / 30000000) AS BIGINT) - k) * 30000000) AS window_start,
       make_timestamp((CAST(floor(epoch_us(e."timestamp") / 30000000) AS BIGINT) - k) * 30000000 + 120000000) AS window_end
FROM serve_events e, unnest([0, 1, 2, 3]) AS t(k)
WHERE e."timestamp" IS NOT NULL
