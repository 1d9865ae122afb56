-- Units sold per customer country.
SELECT min(c.country) AS country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY upper(rtrim(c.country))
