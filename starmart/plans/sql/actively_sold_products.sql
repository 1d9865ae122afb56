-- Current products with at least one sale.
SELECT product_key, product_number, product_name, category, subcategory, product_line
FROM dim_products WHERE product_key IN (SELECT product_key FROM fact_product_lines WHERE product_key IS NOT NULL)
