WITH ${landed_files},
contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM body GROUP BY ALL
)
SELECT
    file_id,
    object_key,
    coalesce(len(lines), 0) AS row_count,
    len(column_names)::INTEGER AS column_count,
    column_names,
    coalesce(lines[:5], []) AS preview
FROM files LEFT JOIN contents USING (file_id)
