WITH ${providers}, ${latest_revisions}
SELECT data_year, ${processed_columns}, NULL::BIGINT AS revision_id
FROM providers ANTI JOIN latest USING (rndrng_npi, data_year)
UNION ALL
SELECT data_year, ${processed_columns}, revision_id FROM latest
