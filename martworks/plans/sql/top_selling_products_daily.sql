SELECT t.product_id, p.product_name, c.category_name, CAST(t.created_at AS DATE) AS snapshot_date,
  SUM(t.total_amount) AS total_revenue, CAST(now() AS TIMESTAMP) AS processed_at
FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)) t JOIN (SELECT product_id, product_name, category_id, price, created_at, updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1) p ON t.product_id = p.product_id JOIN (SELECT DISTINCT category_id, category_name FROM products) c ON p.category_id = c.category_id
GROUP BY 1, 2, 3, 4
