WITH ${providers}, ${latest_revisions},
sides AS (
    SELECT 'before' AS side, * FROM providers
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM providers ANTI JOIN latest USING (rndrng_npi, data_year)
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM latest
)
SELECT
    rndrng_prvdr_state_abrvtn,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    sum(cents) FILTER (side = 'before') / 100 AS payment_before,
    sum(cents) FILTER (side = 'after') / 100 AS payment_after,
    count(*) FILTER (side = 'before' AND is_high_cost_outlier) AS outliers_before,
    count(*) FILTER (side = 'after' AND is_high_cost_outlier) AS outliers_after
FROM sides
GROUP BY ALL
