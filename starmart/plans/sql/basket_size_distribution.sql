-- Orders by number of lines and of distinct products.
, per_order AS (
    SELECT order_number, count(*) AS line_count, count(DISTINCT upper(rtrim(sls_prd_key))) AS distinct_products,
           sum(sales_amount) AS s
    FROM fact_lines WHERE order_number IS NOT NULL GROUP BY order_number
)
SELECT line_count, distinct_products, count(*) AS orders, CAST(sum(s) AS BIGINT) AS total_sales
FROM per_order GROUP BY line_count, distinct_products
