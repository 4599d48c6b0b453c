SELECT ENCOUNTERCLASS AS encounter_class, count(*) AS rows FROM encounters GROUP BY 1
