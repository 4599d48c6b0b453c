SELECT 'encounters' AS table_name, count(*) AS row_count FROM encounters
