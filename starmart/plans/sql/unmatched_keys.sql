-- Sales product numbers and customer ids matching no dimension row.
SELECT 'product' AS key_type, upper(rtrim(sls_prd_key)) AS key_value, count(*) AS line_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_product_lines WHERE product_key IS NULL GROUP BY upper(rtrim(sls_prd_key))
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*), min(order_date), max(order_date)
FROM fact_lines s WHERE sls_cust_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id) GROUP BY sls_cust_id
