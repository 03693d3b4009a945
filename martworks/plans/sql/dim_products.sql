SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT product_id, product_name, category_id, price, created_at, updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1)
