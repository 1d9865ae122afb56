-- Per-customer spending, first and last order, lifespan and segment.
, per_customer AS (
    SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_spending,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM fact_sales GROUP BY customer_key
), lifecycle AS (
    SELECT *, CAST((year(last_order) - year(first_order)) * 12 + month(last_order) - month(first_order) AS INTEGER) AS lifespan
    FROM per_customer
), segmented AS (
    SELECT *, CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
                   WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular'
                   ELSE 'New' END AS customer_segment
    FROM lifecycle
)
SELECT customer_key, total_spending, first_order, last_order, lifespan, customer_segment FROM segmented
