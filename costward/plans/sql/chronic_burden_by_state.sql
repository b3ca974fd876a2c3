WITH ${providers}, ${condition_values}
SELECT
    rndrng_prvdr_state_abrvtn,
    condition_name,
    count(percentage) AS reported_rows,
    count(*) - count(percentage) AS missing_rows,
    sum(percentage * tot_benes) / sum(tot_benes) FILTER (percentage IS NOT NULL) AS reported_pct,
    sum(coalesce(percentage, 0) * tot_benes) / sum(tot_benes) AS zero_filled_pct
FROM condition_values
GROUP BY ALL
