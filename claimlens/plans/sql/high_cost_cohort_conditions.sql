WITH cohort AS (SELECT DISTINCT patient_id FROM {{top_cost_decile_patients}} t)
SELECT c.CODE AS snomed_code, c.DESCRIPTION AS condition, count(DISTINCT c.PATIENT) AS cohort_patients,
       count(*) AS records,
       HALF_UP(count(DISTINCT c.PATIENT), (SELECT count(*) FROM cohort), 100, 1) AS share_of_cohort
FROM conditions c WHERE c.PATIENT IN (SELECT patient_id FROM cohort)
GROUP BY c.CODE, c.DESCRIPTION
