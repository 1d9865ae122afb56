-- Order-to-shipment days per order year.
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
       avg(shipping_date - order_date) AS avg_ship_days, CAST(max(shipping_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE shipping_date < order_date) AS ship_before_order,
       count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipping_date) AS shipped_after_due
FROM fact_lines WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY year(order_date)
