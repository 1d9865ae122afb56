-- Yearly sales per category with the previous year's sales and growth.
, yearly AS (
    SELECT upper(rtrim(p.category)) AS ck, min(p.category) AS category, CAST(year(f.order_date) AS INTEGER) AS order_year,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_product_lines f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY upper(rtrim(p.category)), year(f.order_date)
)
SELECT a.category, a.order_year, a.total_sales, b.total_sales AS previous_year_sales,
       CASE WHEN b.total_sales IS NULL OR b.total_sales = 0 THEN NULL ELSE (CASE WHEN ((a.total_sales - b.total_sales) < 0) <> (b.total_sales < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST((a.total_sales - b.total_sales) AS HUGEINT)) + abs(CAST(b.total_sales AS HUGEINT))) // (2 * abs(CAST(b.total_sales AS HUGEINT)))) / 100.0 END AS growth_percent
FROM yearly a LEFT JOIN yearly b ON a.ck IS NOT DISTINCT FROM b.ck AND b.order_year = a.order_year - 1
