WITH pc AS {{patient_cost}},
pairs AS (SELECT sum(abs(a.total_cost - b.total_cost)) AS d FROM pc a, pc b)
SELECT CAST(count(*) AS BIGINT) AS patients, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(28,2)) AS total_cost,
       CASE WHEN sum(total_cost) <> 0
            THEN CAST((SELECT d FROM pairs) AS DOUBLE) / (2 * count(*) * CAST(sum(total_cost) AS DOUBLE)) END AS gini
FROM pc
