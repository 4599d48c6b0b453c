WITH lines AS (
    SELECT PROCEDURECODE AS code, NOTES FROM claims_transactions
    WHERE TYPE = 'CHARGE' AND PROCEDURECODE IS NOT NULL AND PROCEDURECODE <> ''
),
labels AS (SELECT code, NOTES, count(*) AS n FROM lines WHERE NOTES IS NOT NULL GROUP BY code, NOTES),
common AS (
    SELECT code, NOTES AS common_label FROM (
        SELECT code, NOTES, row_number() OVER (PARTITION BY code ORDER BY n DESC, NOTES) AS r FROM labels)
    WHERE r = 1
)
SELECT l.code AS procedure_code, count(*) AS lines, count(DISTINCT l.NOTES) AS variants,
       any_value(c.common_label) AS common_label, max(l.NOTES) AS greatest_label
FROM lines l LEFT JOIN common c ON c.code = l.code
GROUP BY l.code
