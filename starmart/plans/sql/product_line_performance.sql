-- Sales, units and share of total per product line.
, per_line AS (
    SELECT min(p.product_line) AS product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(f.quantity) AS BIGINT) AS total_quantity
    FROM fact_product_lines f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY upper(rtrim(p.product_line))
), with_total AS (
    SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM per_line
)
SELECT product_line, total_sales, total_quantity, overall_sales, CASE WHEN overall_sales IS NULL OR overall_sales = 0 THEN NULL ELSE (CASE WHEN (total_sales < 0) <> (overall_sales < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(total_sales AS HUGEINT)) + abs(CAST(overall_sales AS HUGEINT))) // (2 * abs(CAST(overall_sales AS HUGEINT)))) / 100.0 END AS percentage_of_total
FROM with_total
