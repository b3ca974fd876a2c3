WITH ${providers},
ordered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY data_year ORDER BY payment) AS i,
        count(*) OVER (PARTITION BY data_year) AS n
    FROM providers
    WHERE payment > 0
)
SELECT
    data_year,
    count(*) AS provider_count,
    sum(cents) / 100 AS total_payment,
    sum(payment) FILTER (i > n - ceil(n / 100)) / sum(payment) AS top1_share,
    sum(payment) FILTER (i > n - ceil(n / 10)) / sum(payment) AS top10_share,
    sum((2 * i - n - 1) * payment) / (count(*) * sum(payment)) AS gini
FROM ordered
GROUP BY ALL
