SELECT product_id, product_name, category_id, category_name, CAST(price AS DOUBLE) AS price, created_at, updated_at,
  CAST(now() AS TIMESTAMP) AS loaded_at
FROM products
