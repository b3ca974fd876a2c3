split AS (
    SELECT *, if(line_text = '', [], list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: if(
            starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
            field
        )
    )) AS fields,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM landing_lines
),
files AS (
    SELECT
        uploads.*,
        coalesce(header.fields, []) AS column_names,
        list_transform(column_names, lambda name: lower(name)) AS names,
        list_filter([
            'bene_cc_ph_ckd_v2_pct', 'bene_cc_ph_diabetes_v2_pct', 'bene_cc_ph_hf_nonihd_v2_pct',
            'bene_cc_ph_hypertension_v2_pct', 'rndrng_npi', 'rndrng_prvdr_last_org_name',
            'rndrng_prvdr_state_abrvtn', 'rndrng_prvdr_type', 'tot_benes', 'tot_mdcr_alowd_amt',
            'tot_mdcr_pymt_amt', 'tot_sbmtd_chrg', 'tot_srvcs'
        ], lambda name: NOT list_contains(names, name)) AS missing_columns,
        len(missing_columns) = 0 AS loadable
    FROM landing_files uploads
    LEFT JOIN (FROM split WHERE place = 1) header USING (file_id)
    WHERE ends_with(object_key, '.csv') AND size_bytes <> 0
),
body AS (
    SELECT
        *,
        list_transform(fields, lambda field:
            if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
        ) AS integers,
        list_transform(fields, lambda field: if(
            regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)),
            try_cast(field AS DOUBLE),
            NULL
        )) AS decimals
    FROM split JOIN files USING (file_id)
    WHERE place > 1 AND line_text <> ''
)
