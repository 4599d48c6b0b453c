WITH r AS {{inpatient_readmissions_30d}},
enc AS (SELECT DISTINCT Id, PAYER FROM encounters),
pay AS (SELECT DISTINCT ON (Id) Id, NAME, OWNERSHIP FROM payers),
t AS (
    SELECT CASE WHEN p.NAME = 'NO_INSURANCE' THEN 'Uninsured' WHEN p.OWNERSHIP = 'GOVERNMENT' THEN 'Government'
                ELSE 'Private' END AS payer_type, r.readmitted
    FROM r LEFT JOIN enc e ON e.Id = r.encounter_id LEFT JOIN pay p ON p.Id = e.PAYER
),
g AS (SELECT payer_type, count(*) AS index_stays, count(*) FILTER (WHERE readmitted) AS readmissions
      FROM t GROUP BY payer_type)
SELECT *, HALF_UP(readmissions, index_stays, 100, 1) AS readmission_rate FROM g
