-- Distinct (category, subcategory, product_name) of current products, smallest spelling per folded tuple.
SELECT first(category ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST) AS category,
       first(subcategory ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST) AS subcategory,
       first(product_name ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST) AS product_name
FROM dim_products
GROUP BY upper(rtrim(category)), upper(rtrim(subcategory)), upper(rtrim(product_name))
