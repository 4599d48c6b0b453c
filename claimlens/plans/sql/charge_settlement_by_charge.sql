WITH tx AS (SELECT DISTINCT * FROM claims_transactions),
t AS (SELECT *, upper(trim(TYPE)) AS ty FROM tx)
SELECT CHARGEID AS charge_id,
       coalesce(bool_or(ty = 'CHARGE'), false) AS has_charge,
       CAST(coalesce(sum(MONEY(AMOUNT)) FILTER (WHERE ty = 'CHARGE'), 0) AS DECIMAL(28,2)) AS charged,
       CAST(coalesce(sum(MONEY(PAYMENTS)) FILTER (WHERE ty = 'PAYMENT'), 0) AS DECIMAL(28,2)) AS paid,
       CAST(coalesce(sum(MONEY(ADJUSTMENTS)) FILTER (WHERE ty = 'ADJUSTMENT'), 0) AS DECIMAL(28,2)) AS adjusted,
       CAST(coalesce(sum(MONEY(TRANSFERS)) FILTER (WHERE ty IN ('TRANSFEROUT', 'TRANSFERIN')), 0) AS DECIMAL(28,2))
           AS transferred,
       CAST(coalesce(sum(MONEY(AMOUNT)) FILTER (WHERE ty = 'CHARGE'), 0)
            - coalesce(sum(MONEY(PAYMENTS)) FILTER (WHERE ty = 'PAYMENT'), 0)
            - coalesce(sum(MONEY(ADJUSTMENTS)) FILTER (WHERE ty = 'ADJUSTMENT'), 0) AS DECIMAL(28,2)) AS balance
FROM t GROUP BY CHARGEID
