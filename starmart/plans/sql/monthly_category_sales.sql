-- Sales, units and distinct orders per month and category.
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, min(p.category) AS category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS order_count
FROM fact_product_lines f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, upper(rtrim(p.category))
