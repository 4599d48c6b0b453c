WITH pc AS {{patient_cost}},
n AS (SELECT greatest(1, CAST(round_even(count(*) * 0.1::DOUBLE, 0) AS BIGINT)) AS k FROM pc),
ranked AS (
    SELECT row_number() OVER (ORDER BY total_cost DESC, patient_id ASC NULLS FIRST,
                                       gender ASC NULLS FIRST, age ASC NULLS FIRST) AS cohort_rank,
           patient_id, gender, age, encounters, total_cost
    FROM pc
)
SELECT CAST(cohort_rank AS INTEGER) AS cohort_rank, patient_id, gender, age, encounters, total_cost
FROM ranked WHERE cohort_rank <= (SELECT k FROM n)
ORDER BY cohort_rank
