WITH n AS (SELECT count(*) AS n FROM {{patient_cost}} pc),
k AS (SELECT n, greatest(1, CAST(round_even(n * 0.1::DOUBLE, 0) AS BIGINT)) AS k FROM n),
t AS (SELECT sum(MONEY(AMOUNT)) FILTER (WHERE TYPE = 'CHARGE') AS charged, sum(MONEY(PAYMENTS)) AS paid
      FROM claims_transactions)
SELECT CAST(k.n AS BIGINT) AS patients, CAST(k.k AS BIGINT) AS cohort_size,
       CAST(CASE WHEN k.n > 0 THEN (100 * k.k) // k.n END AS BIGINT) AS pct_of_patients,
       HALF_EVEN(t.paid, t.charged, 100) AS pct_paid
FROM k, t
