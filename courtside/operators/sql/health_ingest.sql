SELECT timezone('UTC', "time") AS "time", component, status, message_count, notes
FROM heartbeats
WHERE component IS NOT NULL AND status IS NOT NULL
  AND "time" >= (SELECT max("time") FROM heartbeats) - INTERVAL 168 HOURS
