-- Yearly sales and the running total across years.
, yearly AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM fact_lines WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, total_sales, CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales FROM yearly
