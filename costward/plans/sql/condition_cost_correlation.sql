WITH ${providers}, ${condition_values},
pairs AS (
    SELECT condition_name, percentage, payment / tot_benes AS cost
    FROM condition_values
    WHERE percentage IS NOT NULL AND payment IS NOT NULL
),
ranked AS (
    SELECT
        *,
        rank() OVER by_percentage + count(*) OVER by_percentage AS percentage_rank,
        rank() OVER by_cost + count(*) OVER by_cost AS cost_rank
    FROM pairs
    WINDOW
        by_percentage AS (PARTITION BY condition_name ORDER BY percentage),
        by_cost AS (PARTITION BY condition_name ORDER BY cost)
)
SELECT
    condition_name,
    count(cost) AS pair_count,
    nullif(corr(percentage, cost), 'NaN') AS pearson,
    nullif(corr(percentage_rank, cost_rank), 'NaN') AS spearman
FROM (VALUES ('diabetes'), ('hypertension'), ('hf_nonihd'), ('ckd')) conditions(condition_name)
LEFT JOIN ranked USING (condition_name)
GROUP BY ALL
