WITH pc AS {{patient_cost}},
r AS (SELECT patient_id, total_cost,
             row_number() OVER (ORDER BY total_cost DESC, patient_id ASC NULLS FIRST, gender ASC NULLS FIRST,
                                         age ASC NULLS FIRST) AS rank
      FROM pc),
c AS (SELECT *, sum(total_cost) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_cost FROM r)
SELECT CAST(rank AS BIGINT) AS rank, patient_id, total_cost, CAST(cumulative_cost AS DECIMAL(28,2)) AS cumulative_cost,
       CASE WHEN (SELECT sum(total_cost) FROM pc) <> 0
            THEN CAST(cumulative_cost AS DOUBLE) * 100 / CAST((SELECT sum(total_cost) FROM pc) AS DOUBLE) END
           AS cumulative_pct,
       CAST(rank AS DOUBLE) * 100 / (SELECT count(*) FROM pc) AS patient_pct
FROM c
