WITH enc AS (SELECT DISTINCT * FROM encounters)
SELECT REASONCODE AS reason_code, max(REASONDESCRIPTION) AS reason, count(*) AS encounters,
       count(DISTINCT PATIENT) AS patients,
       CAST(coalesce(sum(MONEY(TOTAL_CLAIM_COST)), 0) AS DECIMAL(28,2)) AS total_cost
FROM enc WHERE REASONCODE IS NOT NULL AND regexp_replace(REASONCODE, '^\s+|\s+$', '', 'g') <> ''
GROUP BY REASONCODE
