WITH src AS (
  SELECT 'customers' AS table_name, run_date, customer_id AS k FROM customers
  UNION ALL SELECT 'transactions', run_date, trx_id FROM transactions
  UNION ALL SELECT 'payments', run_date, payment_id FROM payments),
c AS (SELECT table_name, run_date, k, COUNT(*) AS n FROM src GROUP BY 1, 2, 3),
f AS (SELECT table_name, k, MIN(run_date) AS first_run FROM c WHERE k IS NOT NULL GROUP BY 1, 2)
SELECT table_name, run_date, k AS key_value, 'null' AS reason, n AS rows FROM c WHERE k IS NULL
UNION ALL SELECT table_name, run_date, k, 'repeated', n FROM c WHERE k IS NOT NULL AND n > 1
UNION ALL SELECT c.table_name, c.run_date, c.k, 'stored', c.n FROM c JOIN f ON c.table_name = f.table_name AND c.k = f.k WHERE c.run_date > f.first_run
