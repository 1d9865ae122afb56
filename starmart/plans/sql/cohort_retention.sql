-- Active customers of each first-purchase cohort per later month.
, active AS (
    SELECT DISTINCT known_customer, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fact_customer_lines WHERE known_customer IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT known_customer, min(month) AS cohort_month FROM active GROUP BY known_customer
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(DISTINCT a.known_customer) AS active_customers, s.cohort_size
FROM active a JOIN cohorts c USING (known_customer) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
