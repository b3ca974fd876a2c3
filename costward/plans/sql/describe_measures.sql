WITH ${providers},
measures AS (
    SELECT
        unnest(['tot_mdcr_pymt_amt', 'tot_benes', 'tot_srvcs']) AS column_name,
        unnest([coalesce(payment, 0), coalesce(tot_benes, 0), coalesce(services, 0)]) AS measure
    FROM providers
)
SELECT
    column_name,
    count(measure) AS value_count,
    avg(measure) AS mean_value,
    stddev_samp(measure) AS std_value,
    min(measure) AS min_value,
    quantile_cont(measure, 0.25) AS p25,
    quantile_cont(measure, 0.5) AS p50,
    quantile_cont(measure, 0.75) AS p75,
    max(measure) AS max_value
FROM (VALUES ('tot_mdcr_pymt_amt'), ('tot_benes'), ('tot_srvcs')) described(column_name)
LEFT JOIN measures USING (column_name)
GROUP BY ALL
