-- NULL counts of the declared not-null columns of the prepared shop views (a NULL raw value is a NULL prepared value).
SELECT 'prep_customers' AS model, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'customer_name' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'email' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'birth_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE birthday IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'phone_number' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE phone_number IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'join_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'created_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'updated_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_customers' AS model, 'run_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS failures FROM customers
UNION ALL SELECT 'prep_transactions' AS model, 'transaction_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trx_id IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'unit_price' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'quantity' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'total_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'created_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'updated_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_transactions' AS model, 'run_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS failures FROM transactions
UNION ALL SELECT 'prep_payments' AS model, 'payment_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL SELECT 'prep_payments' AS model, 'transaction_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trx_id IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL SELECT 'prep_payments' AS model, 'amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL SELECT 'prep_payments' AS model, 'created_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL SELECT 'prep_payments' AS model, 'updated_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL SELECT 'prep_payments' AS model, 'run_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS failures FROM payments
UNION ALL SELECT 'prep_products' AS model, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM products
UNION ALL SELECT 'prep_products' AS model, 'product_name' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS failures FROM products
UNION ALL SELECT 'prep_products' AS model, 'category_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS failures FROM products
UNION ALL SELECT 'prep_products' AS model, 'category_name' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS failures FROM products
UNION ALL SELECT 'prep_products' AS model, 'price' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures FROM products
UNION ALL SELECT 'prep_products' AS model, 'created_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM products
UNION ALL SELECT 'prep_products' AS model, 'updated_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failures FROM products
