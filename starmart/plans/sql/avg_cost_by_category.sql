-- Integer mean product cost per category.
SELECT min(category) AS category, CASE WHEN count(cost) > 0 THEN CAST(sum(cost) // count(cost) AS BIGINT) END AS avg_cost
FROM dim_products GROUP BY upper(rtrim(category))
