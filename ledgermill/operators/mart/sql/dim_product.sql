SELECT row_number() OVER (ORDER BY product_id)::INT AS product_key, * FROM products
