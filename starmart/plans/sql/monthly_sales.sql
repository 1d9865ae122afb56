-- Sales, distinct customers and units per calendar month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT known_customer) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_customer_lines WHERE order_date IS NOT NULL
GROUP BY 1
