-- Distinct orders, sales and truncated average order value per month.
, monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(DISTINCT order_number) AS orders,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM fact_lines WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_month, orders, total_sales, CASE WHEN orders > 0 THEN total_sales // orders END AS avg_order_value FROM monthly
