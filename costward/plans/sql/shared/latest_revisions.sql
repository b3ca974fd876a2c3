latest AS (
    SELECT revision_id, revised_at, data_year, ${usable_values}
    FROM provider_revisions
    WHERE rndrng_npi IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rndrng_npi, data_year ORDER BY revised_at DESC, revision_id DESC
    )
)
