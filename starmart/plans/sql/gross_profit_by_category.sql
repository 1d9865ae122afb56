-- Yearly profit per category at the cost of the product version in force on the order date.
, versions AS (
    SELECT upper(rtrim(p.prd_key)) AS number, p.prd_start_dt AS since, p.prd_id, p.prd_cost, c.cat
    FROM silver_products p LEFT JOIN erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
    WHERE p.prd_start_dt IS NOT NULL
),
dated AS (SELECT row_number() OVER () AS line, * FROM silver_sales WHERE sls_order_dt IS NOT NULL),
costed AS (
    SELECT d.*, v.cat, v.prd_cost, v.prd_cost + d.sls_sales + d.sls_quantity IS NOT NULL AS is_costed
    FROM dated d LEFT JOIN versions v ON upper(rtrim(d.sls_prd_key)) = v.number AND v.since <= d.sls_order_dt
    QUALIFY row_number() OVER (PARTITION BY d.line ORDER BY v.since DESC NULLS LAST, v.prd_id DESC NULLS LAST) = 1
),
sums AS (
    SELECT year(sls_order_dt) AS order_year, min(cat) AS category,
           sum(sls_sales) FILTER (is_costed) AS total_sales,
           sum(sls_quantity * prd_cost) FILTER (is_costed) AS total_cost,
           sum(sls_sales) FILTER (NOT is_costed) AS uncosted_sales
    FROM costed GROUP BY order_year, upper(rtrim(cat))
)
SELECT order_year, category, total_sales, total_cost, total_sales - total_cost AS gross_profit,
       round(100 * (total_sales - total_cost)::DOUBLE / nullif(total_sales, 0), 2) AS margin_percent, uncosted_sales
FROM sums
