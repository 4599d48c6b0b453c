WITH c AS (
    SELECT table_name, column_name, ordinal_position FROM information_schema.columns
    WHERE table_name IN ('patients', 'payers', 'encounters', 'conditions', 'claims_transactions')
)
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_column,
       regexp_replace(column_name, '[^A-Za-z0-9_]', '_', 'g') AS landed_column
FROM c
