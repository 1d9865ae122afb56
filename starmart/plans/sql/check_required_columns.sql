-- NULL counts of columns that must be filled (only columns with NULLs).
SELECT * FROM (
    SELECT 'fact_sales' AS table_name, 'order_number' AS column_name, count(*) FILTER (WHERE order_number IS NULL) AS null_count FROM fact_sales
    UNION ALL SELECT 'dim_customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_number', count(*) FILTER (WHERE product_number IS NULL) FROM dim_products
) WHERE null_count > 0
