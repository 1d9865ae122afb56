-- Row counts and sales totals of raw, silver and gold.
SELECT 'sales_lines' AS measure, (SELECT count(*) FROM crm_sales_details) AS bronze_value,
       (SELECT count(*) FROM silver_sales) AS silver_value, (SELECT count(*) FROM fact_sales) AS gold_value
UNION ALL SELECT 'customers', (SELECT count(*) FROM crm_cust_info), (SELECT count(*) FROM silver_customers), (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products), (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'sales_amount', (SELECT CAST(sum(sls_sales) AS BIGINT) FROM crm_sales_details),
       (SELECT CAST(sum(sls_sales) AS BIGINT) FROM silver_sales), (SELECT CAST(sum(sales_amount) AS BIGINT) FROM fact_sales)
