-- Current products never sold.
SELECT product_key, product_number, product_name, category, start_date
FROM dim_products WHERE product_key NOT IN (SELECT product_key FROM fact_product_lines WHERE product_key IS NOT NULL)
