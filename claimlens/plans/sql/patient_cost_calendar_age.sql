-- The patient cost model with age as the difference of two calendar years.
WITH spend AS (
    SELECT PATIENT, count(Id) AS visits, sum(MONEY(TOTAL_CLAIM_COST)) AS billed FROM encounters GROUP BY PATIENT
), people AS (
    SELECT Id, GENDER, BIRTHDATE, count(*) AS copies FROM patients GROUP BY ALL
), today AS (
    SELECT left(max(START), 4) AS year FROM encounters
)
SELECT people.Id AS patient_id, GENDER AS gender,
       TRY_CAST(regexp_extract(year, '^[0-9]{4}$') AS INTEGER) - TRY_CAST(regexp_extract(BIRTHDATE, '^[0-9]{4}') AS INTEGER) AS age,
       CAST(copies * ifnull(visits, 0) AS BIGINT) AS encounters,
       CAST(copies * ifnull(billed, 0) AS DECIMAL(18,2)) AS total_cost
FROM people CROSS JOIN today LEFT JOIN spend ON spend.PATIENT = people.Id
