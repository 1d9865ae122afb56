-- Business keys held by more than one dimension row.
SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', upper(rtrim(product_number)), count(*)
FROM dim_products WHERE product_number IS NOT NULL GROUP BY upper(rtrim(product_number)) HAVING count(*) > 1
