SELECT product_id, product_name, category_id, category_name, price, created_at, updated_at FROM products
