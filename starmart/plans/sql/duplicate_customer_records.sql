-- CRM customer ids with several raw records.
SELECT cst_id, count(*) AS row_count, count(cst_create_date) AS dated_rows, max(cst_create_date) AS latest_create_date
FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1
