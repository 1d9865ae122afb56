-- Kaplan-Meier estimate of the share of customers who have not bought again, by days since their first purchase.
, order_days AS (
    SELECT DISTINCT sls_cust_id AS c, sls_order_dt AS d FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
firsts AS (SELECT c, min(d) AS first FROM order_days GROUP BY c),
waits AS (
    SELECT f.c, min(o.d) IS NOT NULL AS back, coalesce(min(o.d), (SELECT max(d) FROM order_days)) - f.first AS days
    FROM firsts f LEFT JOIN order_days o ON o.c = f.c AND o.d > f.first
    GROUP BY f.c, f.first
),
steps AS (
    SELECT t.days, (SELECT count(*) FROM waits w WHERE w.days >= t.days) AS at_risk, count(*) AS returned
    FROM waits t WHERE t.back GROUP BY t.days
)
SELECT CAST(days AS INTEGER) AS days_since_first, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS not_returned_share
FROM steps
