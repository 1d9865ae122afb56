-- Yearly integer mean price and its cumulative integer mean.
, yearly AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
           CASE WHEN count(price) > 0 THEN CAST(sum(price) // count(price) AS BIGINT) END AS avg_price
    FROM fact_lines WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, avg_price,
       CASE WHEN count(avg_price) OVER w > 0 THEN CAST(sum(avg_price) OVER w // count(avg_price) OVER w AS BIGINT) END AS moving_average_price
FROM yearly
WINDOW w AS (ORDER BY order_date)
