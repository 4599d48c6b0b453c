-- Every patient with age at the latest encounter, visits and total cost.
SELECT
    pt.Id AS patient_id,
    pt.GENDER AS gender,
    CAST(((SELECT max(epoch_ms(TS(START)) // 1000) FROM encounters)
          - (DATEVAL(pt.BIRTHDATE) - DATE '1970-01-01') * 86400) // 31557600 AS INTEGER) AS age,
    CAST(count(e.Id) AS BIGINT) AS encounters,
    CAST(coalesce(sum(MONEY(e.TOTAL_CLAIM_COST)), 0) AS DECIMAL(18,2)) AS total_cost
FROM patients pt
LEFT JOIN encounters e ON e.PATIENT = pt.Id
GROUP BY pt.Id, pt.GENDER, pt.BIRTHDATE
