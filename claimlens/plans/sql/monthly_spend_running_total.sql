WITH m AS (
    SELECT strftime(TS(START), '%Y-%m') AS month, count(*) AS encounters,
           CAST(coalesce(sum(MONEY(TOTAL_CLAIM_COST)), 0) AS DECIMAL(28,2)) AS total_cost
    FROM encounters WHERE TS(START) IS NOT NULL GROUP BY 1
)
SELECT month, encounters, total_cost,
       CAST(sum(total_cost) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
           AS running_total
FROM m
