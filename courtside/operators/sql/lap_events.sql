-- Lap decoding of the telemetry frames; drs_active only from a JSON boolean.
SELECT
    "partition",
    "offset",
    value_text,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(j, '$.event_id') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
         THEN timezone('UTC', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END AS "timestamp",
    CASE WHEN json_type(j, '$.race_id') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.race_id') END AS race_id,
    CASE WHEN json_type(j, '$.circuit') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.circuit') END AS circuit,
    CASE WHEN json_type(j, '$.driver') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.driver') END AS driver,
    CASE WHEN json_type(j, '$.lap') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.lap') AS INTEGER) END AS lap,
    CASE WHEN json_type(j, '$.lap_time_seconds') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.lap_time_seconds') AS DOUBLE) END AS lap_time_seconds,
    CASE WHEN json_type(j, '$.speed_kmh') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.speed_kmh') AS DOUBLE) END AS speed_kmh,
    CASE WHEN json_type(j, '$.tyre_temp_celsius') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.tyre_temp_celsius') AS DOUBLE) END AS tyre_temp_celsius,
    CASE WHEN json_type(j, '$.battery_pct') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.battery_pct') AS DOUBLE) END AS battery_pct,
    CASE WHEN json_type(j, '$.gap_to_leader_seconds') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.gap_to_leader_seconds') AS DOUBLE) END AS gap_to_leader_seconds,
    CASE WHEN json_type(j, '$.drs_active') = 'BOOLEAN' THEN CAST(json_extract(j, '$.drs_active') AS BOOLEAN) END AS drs_active
FROM (
    SELECT "partition", "offset", decode(value) AS value_text, try_cast(decode(value) AS JSON) AS j
    FROM lap_frames
)
