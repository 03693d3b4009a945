SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT payment_id, trx_id AS transaction_id, amount, lower(payment_method) AS payment_method, created_at, updated_at
  FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY run_date DESC, updated_at DESC) = 1))
