-- Fact keys with no dimension row (empty after a correct build).
SELECT 'product_key' AS key_name, product_key AS key_value, count(*) AS row_count FROM fact_sales
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_products) GROUP BY product_key
UNION ALL
SELECT 'customer_key', customer_key, count(*) FROM fact_sales
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customers) GROUP BY customer_key
