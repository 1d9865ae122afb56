-- Dated versions of each customer's name, marital status and gender.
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
)
SELECT cst_id AS customer_id, day AS valid_from, lead(day) OVER (PARTITION BY cst_id ORDER BY day) - 1 AS valid_to,
       first_name, last_name, marital_status, gender
FROM starts
