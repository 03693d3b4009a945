SELECT 'prep_customers' AS model, 'customer_id' AS column_name, customer_id AS value, COUNT(*) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'prep_transactions', 'transaction_id', trx_id, COUNT(*) FROM transactions WHERE trx_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'prep_payments', 'payment_id', payment_id, COUNT(*) FROM payments WHERE payment_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_category', 'category_id', category_id, COUNT(*) FROM (SELECT DISTINCT category_id, category_name FROM products) WHERE category_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
