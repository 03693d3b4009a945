SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1))
