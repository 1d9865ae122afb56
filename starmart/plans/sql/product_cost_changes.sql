-- Each product version's cost against the version before it.
SELECT raw_key, prd_id, prd_start_dt, prd_end_dt, prd_cost,
       lag(prd_cost) OVER w AS previous_cost, prd_cost - lag(prd_cost) OVER w AS cost_change
FROM silver_products
WINDOW w AS (PARTITION BY raw_key ORDER BY prd_start_dt NULLS FIRST, prd_id)
