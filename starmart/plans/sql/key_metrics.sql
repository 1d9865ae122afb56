-- Six headline measures as name/value rows.
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CASE WHEN count(price) > 0 THEN CAST(sum(price) // count(price) AS BIGINT) END FROM fact_sales
UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Products', count(DISTINCT upper(rtrim(product_name))) FROM dim_products
UNION ALL SELECT 'Total Customers', count(*) FROM dim_customers
