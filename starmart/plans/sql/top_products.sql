-- The ten current products with the most revenue.
, per_product AS (
    SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM fact_product_lines WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT r.product_key, p.product_name, p.category, r.total_revenue, r.total_quantity
FROM per_product r JOIN dim_products p ON r.product_key = p.product_key
ORDER BY r.total_revenue DESC NULLS LAST, r.product_key LIMIT 10
