SELECT 'transactions.customer_id' AS child, 'customers.customer_id' AS parent, customer_id AS key_value, COUNT(*) AS rows
  FROM transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'transactions.product_id', 'products.product_id', product_id, COUNT(*)
  FROM transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'payments.trx_id', 'transactions.trx_id', trx_id, COUNT(*)
  FROM payments WHERE trx_id IS NOT NULL AND trx_id NOT IN (SELECT trx_id FROM transactions WHERE trx_id IS NOT NULL) GROUP BY 3
