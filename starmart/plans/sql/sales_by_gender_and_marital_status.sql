-- Buyers and revenue per gender and marital status.
SELECT min(c.gender) AS gender, min(c.marital_status) AS marital_status,
       count(DISTINCT f.customer_key) AS buyers, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY upper(rtrim(c.gender)), upper(rtrim(c.marital_status))
