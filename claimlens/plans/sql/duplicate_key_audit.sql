WITH v AS (
    SELECT 'patients' AS table_name, Id AS k, count(*) AS copies FROM patients GROUP BY ALL
    UNION ALL SELECT 'payers', Id, count(*) FROM payers GROUP BY ALL
    UNION ALL SELECT 'encounters', Id, count(*) FROM encounters GROUP BY ALL
    UNION ALL SELECT 'claims_transactions', ID, count(*) FROM claims_transactions GROUP BY ALL
),
-- GROUP BY ALL above groups by the table name and key only; versions come from whole rows.
whole AS (
    SELECT 'patients' AS table_name, Id AS k, count(*) AS versions
      FROM (SELECT DISTINCT * FROM patients) GROUP BY Id
    UNION ALL SELECT 'payers', Id, count(*) FROM (SELECT DISTINCT * FROM payers) GROUP BY Id
    UNION ALL SELECT 'encounters', Id, count(*) FROM (SELECT DISTINCT * FROM encounters) GROUP BY Id
    UNION ALL SELECT 'claims_transactions', ID, count(*) FROM (SELECT DISTINCT * FROM claims_transactions) GROUP BY ID
),
per_key AS (
    SELECT v.table_name, v.k, v.copies AS rows, w.versions
    FROM v JOIN whole w ON v.table_name = w.table_name AND v.k IS NOT DISTINCT FROM w.k
)
SELECT table_name, CAST(sum(rows) AS BIGINT) AS rows,
       count(*) FILTER (WHERE k IS NOT NULL) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND rows > 1) AS repeated_keys,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE k IS NOT NULL AND versions >= 2) AS conflicting_keys
FROM per_key GROUP BY table_name
