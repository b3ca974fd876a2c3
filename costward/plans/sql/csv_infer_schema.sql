WITH ${landed_files},
header_fields AS (
    SELECT file_id, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM files
),
body_fields AS (
    SELECT file_id, generate_subscripts(fields, 1) AS place, nullif(unnest(fields), '') AS field
    FROM body
    WHERE len(fields) = len(names)
)
SELECT
    file_id,
    place::INTEGER AS position,
    column_name,
    CASE
        WHEN count(field) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+'))
            AND count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(field) AS value_count
FROM header_fields LEFT JOIN body_fields USING (file_id, place)
GROUP BY file_id, place, column_name
