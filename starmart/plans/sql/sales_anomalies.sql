-- Days whose total sales differ from the median of the same weekday within 8 weeks by over 8 median distances.
, totals AS (
    SELECT sls_order_dt AS d, coalesce(CAST(sum(sls_sales) AS BIGINT), 0) AS total FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
),
days AS (
    SELECT c.d, coalesce(t.total, 0) AS total
    FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM totals) c LEFT JOIN totals t ON t.d = c.d
),
near AS (
    SELECT a.d, a.total, b.total AS other
    FROM days a JOIN days b ON abs(a.d - b.d) BETWEEN 7 AND 56 AND abs(a.d - b.d) % 7 = 0
),
expected AS (SELECT d, median(other) AS middle FROM near GROUP BY d)
SELECT n.d AS order_date, n.total AS total_sales, CAST(e.middle AS DOUBLE) AS expected_sales,
       CAST(median(abs(n.other - e.middle)) AS DOUBLE) AS spread
FROM near n JOIN expected e ON e.d = n.d
GROUP BY n.d, n.total, e.middle
HAVING abs(n.total - e.middle) > 8 * median(abs(n.other - e.middle))
