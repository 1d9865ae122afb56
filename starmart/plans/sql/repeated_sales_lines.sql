-- Raw sales lines that arrive more than once, and the amount that the repeats add.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, raw_order_dt AS sls_order_dt, raw_ship_dt AS sls_ship_dt,
       raw_due_dt AS sls_due_dt, raw_sales AS sls_sales, sls_quantity, raw_price AS sls_price,
       count(*) AS copies, (count(*) - 1) * min(sls_sales) AS extra_sales
FROM silver_sales
GROUP BY sls_ord_num, sls_prd_key, sls_cust_id, raw_order_dt, raw_ship_dt, raw_due_dt, raw_sales, sls_quantity, raw_price
HAVING count(*) > 1
