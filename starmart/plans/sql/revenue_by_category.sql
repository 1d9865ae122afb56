-- Revenue per product category.
SELECT min(p.category) AS category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_product_lines f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY upper(rtrim(p.category))
