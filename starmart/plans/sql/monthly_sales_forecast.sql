-- Least-squares line through monthly sales, six months ahead.
, monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales_amount) AS y
    FROM fact_lines WHERE order_date IS NOT NULL GROUP BY 1
), points AS (
    SELECT month, CAST(y AS DOUBLE) AS y,
           CAST((year(month) - year(min(month) OVER ())) * 12 + month(month) - month(min(month) OVER ()) AS DOUBLE) AS t
    FROM monthly WHERE y IS NOT NULL
), fit AS (
    SELECT regr_slope(y, t) AS b, regr_intercept(y, t) AS a, max(t) AS last_t, max(month) AS last_month, count(*) AS n
    FROM points
)
SELECT CAST(last_month + INTERVAL (h) MONTH AS DATE) AS forecast_month, a + b * (last_t + h) AS predicted_sales
FROM fit, range(1, 7) r(h)
WHERE n >= 2
