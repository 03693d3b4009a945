WITH p AS (SELECT transaction_id, SUM(amount) AS paid, COUNT(*) AS n FROM (SELECT payment_id, trx_id AS transaction_id, amount, lower(payment_method) AS payment_method, created_at, updated_at
  FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY run_date DESC, updated_at DESC) = 1)) GROUP BY 1),
t AS (SELECT transaction_id, total_amount FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)))
SELECT COALESCE(t.transaction_id, p.transaction_id) AS transaction_id, t.total_amount AS total, COALESCE(p.paid, 0) AS paid,
  COALESCE(p.n, 0) AS payment_count,
  CASE WHEN t.transaction_id IS NULL THEN 'unknown_transaction' WHEN t.total_amount IS NULL THEN 'no_total'
       WHEN p.n IS NULL THEN 'unpaid' WHEN abs(COALESCE(p.paid, 0) - t.total_amount) <= 0.01 THEN 'match'
       WHEN COALESCE(p.paid, 0) < t.total_amount THEN 'short' ELSE 'over' END AS status
FROM t FULL OUTER JOIN p ON t.transaction_id = p.transaction_id
