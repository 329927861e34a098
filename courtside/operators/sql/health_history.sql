SELECT component, date_trunc('hour', "time") AS "hour", status, count(*) AS beats,
       count(*) / sum(count(*)) OVER (PARTITION BY component, date_trunc('hour', "time")) AS share
FROM heartbeats
GROUP BY component, date_trunc('hour', "time"), status
