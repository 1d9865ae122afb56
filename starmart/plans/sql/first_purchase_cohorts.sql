-- New buyers per month of first purchase and their spending since.
, per_customer AS (
    SELECT known_customer, min(order_date) AS first_order, sum(sales_amount) AS spending
    FROM fact_customer_lines WHERE known_customer IS NOT NULL GROUP BY known_customer
)
SELECT CAST(date_trunc('month', first_order) AS DATE) AS cohort_month, count(*) AS new_customers,
       CAST(sum(spending) AS BIGINT) AS cohort_sales
FROM per_customer WHERE first_order IS NOT NULL GROUP BY 1
