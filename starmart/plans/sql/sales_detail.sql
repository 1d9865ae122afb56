-- Every sales line with its customer and product attributes.
SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity, f.price,
       f.product_key, f.customer_key,
       c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status, c.gender, c.birthdate,
       p.product_id, p.product_number, p.product_name, p.category, p.subcategory, p.maintenance, p.product_line, p.cost
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
