WITH RECURSIVE ${providers},
costs AS (
    SELECT rndrng_prvdr_type AS specialty, payment / tot_benes AS cost
    FROM providers
    WHERE payment > 0 AND tot_benes > 0
),
steps AS (
    SELECT
        specialty,
        0 AS step,
        count(*) AS kept,
        avg(cost) AS mean_cost,
        avg(cost) + 3 * stddev_samp(cost) AS cutoff,
        max(cost) AS highest,
        min(cost) AS lowest
    FROM costs
    GROUP BY specialty
    UNION ALL
    SELECT
        steps.specialty,
        step + 1,
        count(*),
        avg(cost),
        avg(cost) + 3 * stddev_samp(cost),
        max(cost),
        min(cost)
    FROM steps JOIN costs ON costs.specialty IS NOT DISTINCT FROM steps.specialty
    WHERE highest > cutoff AND highest > lowest AND cost <= cutoff
    GROUP BY steps.specialty, step
)
SELECT
    specialty AS rndrng_prvdr_type,
    max(kept) AS provider_count,
    max(kept) - min(kept) AS removed_count,
    max(step) AS rounds,
    arg_max(mean_cost, step) AS trimmed_mean,
    arg_max(cutoff, step) AS cutoff
FROM steps
GROUP BY ALL
