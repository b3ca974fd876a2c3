SELECT
    (cid + 1)::INTEGER AS position,
    lower(name) AS column_name,
    CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM provider_raw) AS row_count,
    (count(*) OVER ())::INTEGER AS column_count
FROM pragma_table_info('provider_raw')
