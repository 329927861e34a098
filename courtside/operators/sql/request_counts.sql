SELECT method, endpoint, CAST(count(*) AS BIGINT) AS requests FROM api_requests GROUP BY method, endpoint
