-- Each subcategory's sales and its share within its category.
, per_sub AS (
    SELECT upper(rtrim(p.category)) AS ck, min(p.category) AS category, min(p.subcategory) AS subcategory,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_product_lines f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY upper(rtrim(p.category)), upper(rtrim(p.subcategory))
), with_total AS (
    SELECT *, CAST(sum(total_sales) OVER (PARTITION BY ck) AS BIGINT) AS category_sales FROM per_sub
)
SELECT category, subcategory, total_sales, category_sales, CASE WHEN category_sales IS NULL OR category_sales = 0 THEN NULL ELSE (CASE WHEN (total_sales < 0) <> (category_sales < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(total_sales AS HUGEINT)) + abs(CAST(category_sales AS HUGEINT))) // (2 * abs(CAST(category_sales AS HUGEINT)))) / 100.0 END AS percentage_of_category
FROM with_total
