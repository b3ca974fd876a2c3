WITH ${providers},
banded AS (
    SELECT data_year, cents, CASE
        WHEN payment IS NULL THEN 'missing'
        WHEN payment < 0 THEN 'negative'
        ELSE list_max(list_filter(
            [0, 1000, 10000, 100000, 1000000, 10000000], lambda lowest: lowest <= payment
        ))::VARCHAR
    END AS band
    FROM providers
),
bands AS (
    SELECT
        *,
        unnest(['missing', 'negative', '0', '1000', '10000', '100000', '1000000', '10000000']) AS band
    FROM (SELECT data_year, count(*) AS year_count FROM providers GROUP BY ALL)
)
SELECT
    data_year,
    band,
    count(banded.band) AS provider_count,
    provider_count / year_count AS provider_share,
    sum(cents) / 100 AS total_payment
FROM bands LEFT JOIN banded USING (data_year, band)
GROUP BY data_year, band, year_count
