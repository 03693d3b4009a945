SELECT 'prep_payments' AS model, 'payment_method' AS column_name, payment_method AS value, COUNT(*) AS rows
  FROM payments WHERE payment_method IS NOT NULL AND payment_method NOT IN ('E_WALLET', 'BANK_TRANSFER', 'CREDIT_CARD', 'CASH_ON_DELIVERY') GROUP BY 3
UNION ALL
SELECT 'fct_payments', 'payment_method', payment_method, COUNT(*) FROM (SELECT payment_id, trx_id AS transaction_id, amount, lower(payment_method) AS payment_method, created_at, updated_at
  FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY run_date DESC, updated_at DESC) = 1))
  WHERE payment_method IS NOT NULL AND payment_method NOT IN ('e_wallet', 'bank_transfer', 'credit_card', 'cash_on_delivery') GROUP BY 3
