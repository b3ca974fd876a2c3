WITH ${providers},
cutoff AS (
    SELECT count(*) AS row_count, quantile_cont(coalesce(payment, 0), 0.99) AS p99_payment
    FROM providers
)
SELECT
    *,
    '$' || format('{:,.2f}', p99_payment) AS p99_text,
    (SELECT count(*) FROM providers WHERE coalesce(payment, 0) > p99_payment) AS outlier_count
FROM cutoff
