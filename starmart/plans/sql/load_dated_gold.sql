-- Sales lines with the customer and product version in force on their order date.
, cleaned AS (
    SELECT cst_id, cst_create_date AS day, trim(cst_firstname) AS first_name, trim(cst_lastname) AS last_name,
           CASE upper(rtrim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unknown' END AS marital_status,
           CASE upper(rtrim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender
    FROM crm_cust_info WHERE cst_id IS NOT NULL
),
smallest AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY cst_id, day ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, marital_status, gender) = 1
        AND (day IS NOT NULL OR max(day) OVER (PARTITION BY cst_id) IS NULL)
),
starts AS (
    SELECT * FROM smallest
    WINDOW w AS (PARTITION BY cst_id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w
        OR marital_status <> lag(marital_status) OVER w OR gender <> lag(gender) OVER w
),
lines AS (SELECT row_number() OVER () AS n, * FROM silver_sales),
customer_version AS (
    SELECT n, v.* FROM lines JOIN starts v ON v.cst_id = sls_cust_id
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY
        CASE WHEN sls_order_dt IS NULL OR day IS NULL OR day <= sls_order_dt THEN 0 ELSE 1 END,
        CASE WHEN sls_order_dt IS NULL OR day <= sls_order_dt THEN day END DESC NULLS LAST, day) = 1
),
product_version AS (
    SELECT n, v.*, c.cat
    FROM lines JOIN silver_products v ON upper(rtrim(v.prd_key)) = upper(rtrim(sls_prd_key))
    LEFT JOIN erp_px_cat_g1v2 c ON upper(rtrim(v.cat_id)) = upper(rtrim(c.id))
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY
        CASE WHEN sls_order_dt IS NULL OR prd_start_dt IS NULL OR prd_start_dt <= sls_order_dt THEN 0 ELSE 1 END,
        CASE WHEN sls_order_dt IS NULL OR prd_start_dt <= sls_order_dt THEN prd_start_dt END DESC NULLS LAST, prd_start_dt, v.prd_id DESC) = 1
)
SELECT l.sls_ord_num AS order_number, l.sls_order_dt AS order_date, l.sls_sales AS sales_amount, l.sls_quantity AS quantity,
       c.cst_id AS customer_id, c.day AS customer_valid_from, c.marital_status, p.prd_id AS product_id, p.prd_cost AS cost, p.cat AS category
FROM lines l LEFT JOIN customer_version c USING (n) LEFT JOIN product_version p USING (n)
