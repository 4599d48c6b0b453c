WITH enc AS (SELECT DISTINCT * FROM encounters)
SELECT PATIENT AS patient_id, count(*) AS encounters,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'ambulatory') AS ambulatory,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'wellness') AS wellness,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'outpatient') AS outpatient,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'emergency') AS emergency,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'inpatient') AS inpatient,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'urgentcare') AS urgentcare,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'home') AS home,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'virtual') AS virtual,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'hospice') AS hospice,
       count(*) FILTER (WHERE ENCOUNTERCLASS = 'snf') AS snf,
       count(*) FILTER (WHERE ENCOUNTERCLASS IS NULL OR ENCOUNTERCLASS NOT IN
           ('ambulatory', 'wellness', 'outpatient', 'emergency', 'inpatient', 'urgentcare', 'home', 'virtual',
            'hospice', 'snf')) AS other_class
FROM enc GROUP BY PATIENT
