WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM numbered
),
keyed AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
owners AS (
    SELECT line_key, min(doc_id) AS owner_id FROM keyed WHERE length(line_key) >= 10 GROUP BY line_key
),
judged AS (
    SELECT *, coalesce(doc_id <> owner_id, false) AS is_dropped
    FROM keyed LEFT JOIN owners USING (line_key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (WHERE is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT is_dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
