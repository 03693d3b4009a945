WITH fact AS (SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions WHERE run_date < DATE '2025-07-01' QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1))),
src AS (SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1))),
mark AS (SELECT max(updated_at) AS w FROM fact),
fresh AS (SELECT src.* FROM src, mark WHERE mark.w IS NULL OR src.updated_at >= mark.w)
SELECT * FROM fact WHERE transaction_id NOT IN (SELECT transaction_id FROM fresh)
UNION ALL
SELECT * FROM fresh
