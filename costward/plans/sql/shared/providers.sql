providers AS (SELECT data_year, ${usable_values} FROM provider_raw)
