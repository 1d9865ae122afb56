-- The ten customers with the most revenue (NULL customer included).
, per_customer AS (
    SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_revenue FROM fact_sales GROUP BY customer_key
), best AS (
    SELECT * FROM per_customer ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS FIRST LIMIT 10
)
SELECT b.customer_key, c.first_name, c.last_name, b.total_revenue
FROM best b LEFT JOIN dim_customers c ON b.customer_key = c.customer_key
