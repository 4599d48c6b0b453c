WITH g AS {{sum_cost}}
SELECT encounter_class, total_cost, HALF_UP(total_cost, (SELECT sum(total_cost) FROM g), 100, 2) AS pct_of_total
FROM g
