-- Raw sales date values that cleaning turns into NULL.
SELECT column_name, raw_value, count(*) AS line_count FROM (
    SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw_value FROM crm_sales_details
    UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
) WHERE raw_value IS NOT NULL AND NOT (raw_value BETWEEN 10000000 AND 99999999)
GROUP BY column_name, raw_value
