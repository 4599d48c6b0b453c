WITH c AS (SELECT ENCOUNTERCLASS AS encounter_class, MONEY(TOTAL_CLAIM_COST) AS cost FROM encounters),
r AS (SELECT encounter_class, cost,
             row_number() OVER (PARTITION BY encounter_class ORDER BY cost) AS rn,
             count(cost) OVER (PARTITION BY encounter_class) AS n
      FROM c WHERE cost IS NOT NULL),
p AS (
    SELECT encounter_class,
           max(cost) FILTER (WHERE rn = greatest(1, CAST(ceil(0.50::DECIMAL(10,4) * n) AS BIGINT))) AS p50,
           max(cost) FILTER (WHERE rn = greatest(1, CAST(ceil(0.90::DECIMAL(10,4) * n) AS BIGINT))) AS p90,
           max(cost) FILTER (WHERE rn = greatest(1, CAST(ceil(0.99::DECIMAL(10,4) * n) AS BIGINT))) AS p99
    FROM r GROUP BY encounter_class
),
s AS (SELECT encounter_class, count(cost) AS valued, max(cost) AS max_cost FROM c GROUP BY encounter_class)
SELECT s.encounter_class, s.valued, p.p50, p.p90, p.p99, s.max_cost
FROM s LEFT JOIN p ON p.encounter_class IS NOT DISTINCT FROM s.encounter_class
