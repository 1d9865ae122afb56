-- Buyers per month and how many buy again within the next three months.
, active AS (
    SELECT DISTINCT known_customer, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM fact_customer_lines WHERE known_customer IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT order_month,
           (year(lead(order_month) OVER w) - year(order_month)) * 12 + month(lead(order_month) OVER w) - month(order_month) AS gap
    FROM active WINDOW w AS (PARTITION BY known_customer ORDER BY order_month)
), monthly AS (
    SELECT order_month, count(*) AS buyers, count(*) FILTER (WHERE gap <= 3) AS repeat_buyers FROM gaps GROUP BY order_month
)
SELECT order_month, buyers, repeat_buyers,
       CASE WHEN buyers = 0 THEN NULL ELSE ((20000 * repeat_buyers + buyers) // (2 * buyers)) / 100.0 END AS repeat_rate
FROM monthly
