-- Distinct customer marital statuses.
SELECT min(marital_status) AS marital_status FROM dim_customers GROUP BY upper(rtrim(marital_status))
