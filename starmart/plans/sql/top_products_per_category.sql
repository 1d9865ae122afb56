-- The three products with the most revenue in each category.
, per_product AS (
    SELECT f.product_key, p.product_name, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_product_lines f JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY f.product_key, p.product_name, p.category
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY upper(rtrim(category)) ORDER BY total_revenue DESC NULLS LAST, product_key) AS INTEGER) AS rank_in_category
    FROM per_product
)
SELECT category, product_key, product_name, total_revenue, rank_in_category FROM ranked WHERE rank_in_category <= 3
