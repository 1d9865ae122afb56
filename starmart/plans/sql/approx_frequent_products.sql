-- Product numbers on at least one percent of all sales lines (exact counts).
SELECT upper(rtrim(sls_prd_key)) AS product_number, count(*) AS approx_lines
FROM silver_sales GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_sales)
