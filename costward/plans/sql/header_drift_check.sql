WITH ${landed_files}
SELECT
    coalesce(array_to_string(
        [if(regexp_matches(name, '[,"]'), '"' || replace(name, '"', '""') || '"', name) FOR name IN names],
        ','
    ), '') AS layout,
    count(*) AS file_count,
    min(uploaded_at) AS first_seen,
    max(uploaded_at) AS last_seen,
    missing_columns,
    loadable
FROM files
GROUP BY ALL
