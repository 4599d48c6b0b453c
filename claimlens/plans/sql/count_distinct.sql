SELECT CODE AS snomed_code, count(DISTINCT PATIENT) AS patients, count(*) AS records FROM conditions GROUP BY CODE
