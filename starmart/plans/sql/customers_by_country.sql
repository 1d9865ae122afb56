-- Customers per country, buyers or not.
SELECT min(country) AS country, count(*) AS total_customers FROM dim_customers GROUP BY upper(rtrim(country))
