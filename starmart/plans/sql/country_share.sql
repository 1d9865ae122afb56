-- Sales per customer country, the grand total and each country's percentage.
, per_country AS (
    SELECT min(c.country) AS country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    GROUP BY upper(rtrim(c.country))
), with_total AS (
    SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM per_country
)
SELECT country, total_sales, overall_sales, CASE WHEN overall_sales IS NULL OR overall_sales = 0 THEN NULL ELSE (CASE WHEN (total_sales < 0) <> (overall_sales < 0) THEN -1 ELSE 1 END) * ((20000 * abs(CAST(total_sales AS HUGEINT)) + abs(CAST(overall_sales AS HUGEINT))) // (2 * abs(CAST(overall_sales AS HUGEINT)))) / 100.0 END AS percentage_of_total
FROM with_total
