SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT DISTINCT category_id, category_name FROM products)
