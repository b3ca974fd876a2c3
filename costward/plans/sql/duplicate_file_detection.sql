WITH contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM landing_lines GROUP BY ALL
)
SELECT
    file_id,
    object_key,
    first(file_id) OVER (PARTITION BY lines ORDER BY uploaded_at, file_id) AS original_file_id,
    len(lines) AS line_count
FROM landing_files JOIN contents USING (file_id)
WHERE ends_with(object_key, '.csv') AND size_bytes <> 0 AND len(lines) >= 2
QUALIFY original_file_id <> file_id
