-- Per raw change table and run_date batch, the NULL count of each column the raw schema requires.
SELECT 'customers' AS table_name, run_date, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'birthday' AS column_name, CAST(count(*) FILTER (WHERE birthday IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'phone_number' AS column_name, CAST(count(*) FILTER (WHERE phone_number IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'join_date' AS column_name, CAST(count(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'customers' AS table_name, run_date, 'run_date' AS column_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS nulls FROM customers GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'trx_id' AS column_name, CAST(count(*) FILTER (WHERE trx_id IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'transactions' AS table_name, run_date, 'run_date' AS column_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS nulls FROM transactions GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'trx_id' AS column_name, CAST(count(*) FILTER (WHERE trx_id IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
UNION ALL SELECT 'payments' AS table_name, run_date, 'run_date' AS column_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS nulls FROM payments GROUP BY run_date
