WITH ${providers},
flags AS (SELECT rndrng_npi, data_year, bool_or(is_high_cost_outlier) AS flagged FROM providers GROUP BY ALL),
groups AS (
    SELECT
        audit_source,
        CASE flagged WHEN true THEN 'flagged' WHEN false THEN 'unflagged' ELSE 'unmatched' END AS flag_group,
        count(*) AS audit_count,
        count(*) FILTER (outcome = 'improper') AS improper_count,
        sum(if(isfinite(recovered_amt), recovered_amt, 0)::DECIMAL(28, 6)) AS recovered
    FROM (SELECT DISTINCT * FROM provider_audits WHERE outcome IN ('improper', 'cleared'))
    LEFT JOIN flags USING (rndrng_npi, data_year)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (recovered),
    improper_count / audit_count AS hit_rate,
    hit_rate / nullif(sum(improper_count) OVER source / sum(audit_count) OVER source, 0) AS lift,
    round(recovered, 2)::DOUBLE AS total_recovered
FROM groups
WINDOW source AS (PARTITION BY audit_source)
