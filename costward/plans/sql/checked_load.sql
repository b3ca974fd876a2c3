WITH ${landed_records},
runs AS (
    SELECT
        uploads.bucket_name,
        count(loadable) AS files_accepted,
        count(*) - count(loadable) AS files_rejected,
        CASE
            WHEN files_accepted = 0 THEN 'validation'
            WHEN NOT bool_and(loadable) THEN 'load'
        END AS failed_stage,
        coalesce(sum(record_count), 0)::BIGINT AS record_count,
        coalesce(sum(outlier_count), 0)::BIGINT AS outlier_count
    FROM landing_files uploads LEFT JOIN files USING (file_id) LEFT JOIN file_totals USING (file_id)
    GROUP BY uploads.bucket_name
)
SELECT
    bucket_name,
    if(failed_stage IS NULL, 'SUCCEEDED', 'FAILED') AS status,
    failed_stage,
    files_accepted,
    files_rejected,
    if(failed_stage IS NULL, record_count, 0) AS rows_written,
    if(failed_stage IS NULL, outlier_count, 0) AS outliers
FROM runs
