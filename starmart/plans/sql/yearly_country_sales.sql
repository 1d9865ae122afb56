-- Sales, units and buyers per country and year.
SELECT min(c.country) AS country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS buyers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY upper(rtrim(c.country)), year(f.order_date)
