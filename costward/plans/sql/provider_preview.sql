SELECT * FROM provider_raw ORDER BY rndrng_npi, data_year, COLUMNS(*) LIMIT 5
