-- Subcategories that at least 2 % of all buyers bought one after another, in twos and threes.
, bought AS (
    SELECT DISTINCT f.sls_cust_id AS c, upper(rtrim(p.subcategory)) AS s, p.subcategory, f.order_date AS d
    FROM fact_product_lines f JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.sls_cust_id IS NOT NULL AND f.order_date IS NOT NULL AND p.subcategory IS NOT NULL
),
labels AS (SELECT s, min(subcategory) AS label FROM bought GROUP BY s),
spans AS (SELECT c, s, min(d) AS first, max(d) AS last FROM bought GROUP BY c, s),
followed AS (
    SELECT a.c, a.s AS s1, b.s AS s2, NULL AS s3 FROM spans a JOIN spans b ON a.c = b.c AND a.first < b.last
    UNION ALL
    SELECT DISTINCT a.c, a.s, b.s, z.s
    FROM spans a JOIN bought b ON a.c = b.c AND a.first < b.d JOIN spans z ON z.c = b.c AND b.d < z.last
),
counted AS (
    SELECT s1, s2, s3, count(*) AS customers, count(*) / (SELECT count(DISTINCT c) FROM bought) AS share FROM followed GROUP BY s1, s2, s3
)
SELECT a.label AS first_subcategory, b.label AS second_subcategory, z.label AS third_subcategory, customers, share
FROM counted JOIN labels a ON a.s = s1 JOIN labels b ON b.s = s2 LEFT JOIN labels z ON z.s = s3
WHERE share >= 0.02
