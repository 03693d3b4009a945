SELECT payment_id, trx_id AS transaction_id, amount, payment_method, created_at, updated_at, run_date FROM payments
