-- Lines, distinct products, amount, units and first date per order number.
SELECT sls_ord_num AS order_number, count(*) AS line_count, count(DISTINCT upper(rtrim(sls_prd_key))) AS distinct_products,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       min(sls_order_dt) AS first_order_date
FROM silver_sales GROUP BY sls_ord_num
