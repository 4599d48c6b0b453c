-- Visits are summed for each patient first; a patients row that is there n times counts them n times.
WITH spend AS (
    SELECT PATIENT, count(Id) AS visits, sum(MONEY(TOTAL_CLAIM_COST)) AS billed FROM encounters GROUP BY PATIENT
), people AS (
    SELECT Id, GENDER, BIRTHDATE, count(*) AS copies FROM patients GROUP BY ALL
), today AS (
    SELECT max(epoch_ms(TS(START)) // 1000) AS seconds FROM encounters
)
SELECT people.Id AS patient_id, GENDER AS gender,
       CAST((seconds - 86400 * (DATEVAL(BIRTHDATE) - DATE '1970-01-01')) // 31557600 AS INTEGER) AS age,
       CAST(copies * ifnull(visits, 0) AS BIGINT) AS encounters,
       CAST(copies * ifnull(billed, 0) AS DECIMAL(18,2)) AS total_cost
FROM people CROSS JOIN today LEFT JOIN spend ON spend.PATIENT = people.Id
