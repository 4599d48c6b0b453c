SELECT ENCOUNTERCLASS AS encounter_class, PAYER AS payer_id, substr(START, 1, 4) AS year, count(*) AS rows
FROM encounters GROUP BY 1, 2, 3
