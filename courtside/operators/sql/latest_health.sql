SELECT component, timezone('UTC', "time") AS "time", status, message_count, notes
FROM heartbeats
QUALIFY row_number() OVER (
    PARTITION BY component ORDER BY "time" DESC, message_count DESC NULLS LAST, status, notes NULLS FIRST) = 1
