WITH tx AS (SELECT DISTINCT * FROM claims_transactions),
l AS (
    SELECT upper(trim(TYPE)) AS type,
           CAST(trunc((epoch_ms(TS(TODATE)) - epoch_ms(TS(FROMDATE))) / 86400000.0) AS BIGINT) AS lag_days
    FROM tx
    WHERE TS(FROMDATE) IS NOT NULL AND TS(TODATE) IS NOT NULL
),
r AS (
    SELECT type, lag_days, row_number() OVER (PARTITION BY type ORDER BY lag_days) AS rn,
           count(*) OVER (PARTITION BY type) AS n
    FROM l
)
SELECT type, count(*) AS transactions,
       CAST(max(lag_days) FILTER (WHERE rn = greatest(1, CAST(ceil(0.50::DECIMAL(10,4) * n) AS BIGINT))) AS INTEGER)
           AS p50_lag,
       CAST(max(lag_days) FILTER (WHERE rn = greatest(1, CAST(ceil(0.95::DECIMAL(10,4) * n) AS BIGINT))) AS INTEGER)
           AS p95_lag,
       CAST(max(lag_days) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag_days > 90) AS late_90
FROM r GROUP BY type
