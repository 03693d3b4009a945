WITH t AS (SELECT * FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1))),
cand AS (SELECT t.transaction_id, p.price, p.updated_at,
   row_number() OVER (PARTITION BY t.transaction_id ORDER BY (p.updated_at <= t.created_at) DESC,
     CASE WHEN p.updated_at <= t.created_at THEN epoch_us(p.updated_at) ELSE -epoch_us(p.updated_at) END DESC) AS rn
  FROM t JOIN products p ON p.product_id = t.product_id)
SELECT t.transaction_id AS trx_id, t.product_id, t.quantity, c.price AS list_price, c.price * t.quantity AS line_total,
  t.total_amount AS recorded_total,
  (c.price * t.quantity IS NULL OR t.total_amount IS NULL OR abs(c.price * t.quantity - t.total_amount) > 0.005) AS differs
FROM t LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.transaction_id = t.transaction_id
