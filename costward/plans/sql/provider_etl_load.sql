WITH ${providers}
SELECT ${processed_columns} FROM providers
