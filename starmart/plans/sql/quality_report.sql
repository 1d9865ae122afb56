-- Problems found and repaired between raw extracts and gold, per table and check.
, known AS (SELECT DISTINCT upper(rtrim(cst_key)) AS k FROM silver_customers)
SELECT 'crm_cust_info' AS table_name, 'null_id' AS check_name, count(*) FILTER (WHERE cst_id IS NULL) AS row_count FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'dropped_copy', count(cst_id) - count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'unmatched_category', count(*) FROM silver_products p
    WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))
UNION ALL SELECT 'crm_sales_details', 'order_date_nulled', count(*) FILTER (WHERE raw_order_dt IS NOT NULL AND sls_order_dt IS NULL) FROM silver_sales
UNION ALL SELECT 'crm_sales_details', 'ship_date_nulled', count(*) FILTER (WHERE raw_ship_dt IS NOT NULL AND sls_ship_dt IS NULL) FROM silver_sales
UNION ALL SELECT 'crm_sales_details', 'due_date_nulled', count(*) FILTER (WHERE raw_due_dt IS NOT NULL AND sls_due_dt IS NULL) FROM silver_sales
UNION ALL SELECT 'crm_sales_details', 'sales_repaired', count(*) FILTER (WHERE sls_sales IS DISTINCT FROM raw_sales) FROM silver_sales
UNION ALL SELECT 'crm_sales_details', 'price_repaired', count(*) FILTER (WHERE sls_price IS DISTINCT FROM raw_price) FROM silver_sales
UNION ALL SELECT 'crm_sales_details', 'unmatched_product', count(*) FROM silver_sales s
    WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)))
UNION ALL SELECT 'crm_sales_details', 'unmatched_customer', count(*) FROM silver_sales s
    WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
UNION ALL SELECT 'erp_cust_az12', 'birthdate_nulled', count(*) FILTER (WHERE raw_bdate IS NOT NULL AND bdate IS NULL) FROM silver_demographics
UNION ALL SELECT 'erp_cust_az12', 'unmatched_customer', count(*) FROM silver_demographics d
    WHERE d.cid IS NULL OR upper(rtrim(d.cid)) NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
UNION ALL SELECT 'erp_loc_a101', 'unmatched_customer', count(*) FROM silver_locations l
    WHERE l.cid IS NULL OR upper(rtrim(l.cid)) NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
