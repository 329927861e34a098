-- Serve decoding of the tennis frames: typed wire fields, a wrongly typed field as null.
SELECT
    "partition",
    "offset",
    value_text,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(j, '$.event_id') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
         THEN timezone('UTC', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END AS "timestamp",
    CASE WHEN json_type(j, '$.match_id') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.match_id') END AS match_id,
    CASE WHEN json_type(j, '$.tournament') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.tournament') END AS tournament,
    CASE WHEN json_type(j, '$.player') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.player') END AS player,
    CASE WHEN json_type(j, '$.opponent') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.opponent') END AS opponent,
    CASE WHEN json_type(j, '$.event_type') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.outcome') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.outcome') END AS outcome,
    CASE WHEN json_type(j, '$.is_first_serve') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.is_first_serve') END AS is_first_serve,
    CASE WHEN json_type(j, '$.speed_kmh') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.speed_kmh') AS DOUBLE) END AS speed_kmh,
    CASE WHEN json_type(j, '$.court_position') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.court_position') END AS court_position,
    CASE WHEN json_type(j, '$.set') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.set') AS INTEGER) END AS "set",
    CASE WHEN json_type(j, '$.game') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.game') AS INTEGER) END AS game,
    CASE WHEN json_type(j, '$.ace_count') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.ace_count') AS INTEGER) END AS ace_count,
    CASE WHEN json_type(j, '$.point_score') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$.point_score') END AS point_score
FROM (
    SELECT "partition", "offset", decode(value) AS value_text, try_cast(decode(value) AS JSON) AS j
    FROM serve_frames
)
