-- Current products per category.
SELECT min(category) AS category, count(*) AS total_products FROM dim_products GROUP BY upper(rtrim(category))
