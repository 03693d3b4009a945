SELECT payment_id, trx_id, amount, payment_method, created_at, updated_at, CAST(updated_at AS DATE) + 1 AS run_date
FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id, updated_at ORDER BY run_date DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY payment_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) = 1
