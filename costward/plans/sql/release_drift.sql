WITH ${providers},
banded AS (
    SELECT data_year, column_name, floor(sign(measure) * ln(1 + abs(measure)) * 4) AS band
    FROM (
        SELECT
            data_year,
            unnest([
                'tot_mdcr_pymt_amt', 'tot_sbmtd_chrg', 'tot_mdcr_alowd_amt', 'tot_benes', 'tot_srvcs',
                'bene_cc_ph_diabetes_v2_pct', 'bene_cc_ph_hypertension_v2_pct',
                'bene_cc_ph_hf_nonihd_v2_pct', 'bene_cc_ph_ckd_v2_pct'
            ]) AS column_name,
            unnest([
                payment, charged, allowed, tot_benes, services, diabetes, hypertension, hf_nonihd, ckd
            ]) AS measure
        FROM providers
    )
),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY data_year, column_name) AS portion
    FROM banded
    GROUP BY data_year, column_name, band
),
compared AS (
    SELECT
        coalesce(latest.data_year, earlier.data_year + 1) AS data_year,
        coalesce(latest.column_name, earlier.column_name) AS column_name,
        coalesce(latest.band, earlier.band) AS band,
        coalesce(latest.portion, 0) AS portion,
        coalesce(earlier.portion, 0) AS earlier_portion
    FROM shares latest
    FULL JOIN shares earlier
        ON latest.data_year = earlier.data_year + 1
        AND latest.column_name = earlier.column_name
        AND latest.band IS NOT DISTINCT FROM earlier.band
)
SELECT
    data_year,
    column_name,
    sum(if(band IS NULL, portion, 0)) AS missing_share,
    sum(if(band IS NULL, earlier_portion, 0)) AS previous_missing_share,
    sum(abs(portion - earlier_portion)) / 2 AS shifted_share
FROM compared
GROUP BY ALL
HAVING sum(portion) > 0 AND sum(earlier_portion) > 0
