-- Surrogate keys that are NULL or repeated (empty after a correct build).
, fact_keyed AS (SELECT row_number() OVER () AS sales_key FROM fact_sales)
SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS row_count FROM dim_customers
GROUP BY customer_key HAVING customer_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY product_key HAVING product_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_sales', sales_key, count(*) FROM fact_keyed GROUP BY sales_key HAVING sales_key IS NULL OR count(*) > 1
