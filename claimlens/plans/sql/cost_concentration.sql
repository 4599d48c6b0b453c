-- k costliest patients by exact rank; ties at the cutoff do not change the sum.
WITH pc AS {{patient_cost}},
n AS (SELECT count(*) AS n, greatest(1, CAST(round_even(count(*) * 0.1::DOUBLE, 0) AS BIGINT)) AS k FROM pc),
ranked AS (SELECT total_cost, row_number() OVER (ORDER BY total_cost DESC) AS r FROM pc)
SELECT CAST(n.n AS BIGINT) AS patients, CAST(n.k AS BIGINT) AS top_patients,
       CAST(CASE WHEN n.n > 0 THEN (100 * n.k) // n.n END AS BIGINT) AS pct_of_patients,
       HALF_UP((SELECT sum(total_cost) FROM ranked WHERE r <= n.k), (SELECT sum(total_cost) FROM pc), 100, 1)
           AS pct_of_total_cost
FROM n
