SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at, run_date FROM transactions
