SELECT component, status,
       CASE WHEN status = 'healthy' THEN 'green' WHEN status = 'degraded' THEN 'amber' ELSE 'red' END AS severity
FROM heartbeats
QUALIFY row_number() OVER (
    PARTITION BY component ORDER BY "time" DESC, message_count DESC NULLS LAST, status, notes NULLS FIRST) = 1
