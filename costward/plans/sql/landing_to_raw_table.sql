WITH ${landed_records}
SELECT * FROM raw
