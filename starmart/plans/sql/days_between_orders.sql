-- Distinct order days and the mean gap between them per customer.
, per_customer AS (
    SELECT customer_key, count(DISTINCT order_date) AS order_days, min(order_date) AS first_day, max(order_date) AS last_day
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
)
SELECT customer_key, order_days,
       CASE WHEN order_days > 1 THEN CAST(last_day - first_day AS DOUBLE) / (order_days - 1) END AS avg_gap_days
FROM per_customer
