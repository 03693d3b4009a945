WITH kept AS (WITH stored AS (SELECT t.product_id, p.product_name, c.category_name, CAST(t.created_at AS DATE) AS snapshot_date,
  SUM(t.total_amount) AS total_revenue, CAST(now() AS TIMESTAMP) AS processed_at
FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions WHERE run_date < DATE '2025-07-01' QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)) t JOIN (SELECT product_id, product_name, category_id, price, created_at, updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1) p ON t.product_id = p.product_id JOIN (SELECT DISTINCT category_id, category_name FROM products) c ON p.category_id = c.category_id
GROUP BY 1, 2, 3, 4),
all_days AS (SELECT t.product_id, p.product_name, c.category_name, CAST(t.created_at AS DATE) AS snapshot_date,
  SUM(t.total_amount) AS total_revenue, CAST(now() AS TIMESTAMP) AS processed_at
FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)) t JOIN (SELECT product_id, product_name, category_id, price, created_at, updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1) p ON t.product_id = p.product_id JOIN (SELECT DISTINCT category_id, category_name FROM products) c ON p.category_id = c.category_id
GROUP BY 1, 2, 3, 4),
mark AS (SELECT max(snapshot_date) AS last_day FROM stored)
SELECT * FROM stored
UNION ALL
SELECT all_days.* FROM all_days, mark WHERE mark.last_day IS NULL OR all_days.snapshot_date > mark.last_day),
recomputed AS (SELECT t.product_id, p.product_name, c.category_name, CAST(t.created_at AS DATE) AS snapshot_date,
  SUM(t.total_amount) AS total_revenue, CAST(now() AS TIMESTAMP) AS processed_at
FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)) t JOIN (SELECT product_id, product_name, category_id, price, created_at, updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1) p ON t.product_id = p.product_id JOIN (SELECT DISTINCT category_id, category_name FROM products) c ON p.category_id = c.category_id
GROUP BY 1, 2, 3, 4),
sides AS (SELECT coalesce(k.product_id, r.product_id) AS product_id, coalesce(k.category_name, r.category_name) AS category_name,
    coalesce(k.snapshot_date, r.snapshot_date) AS snapshot_date, k.total_revenue AS stored_revenue, r.total_revenue AS full_revenue,
    k.snapshot_date IS NOT NULL AS has_stored, r.snapshot_date IS NOT NULL AS has_full
  FROM kept k FULL JOIN recomputed r ON k.product_id IS NOT DISTINCT FROM r.product_id
    AND k.category_name IS NOT DISTINCT FROM r.category_name AND k.snapshot_date = r.snapshot_date)
SELECT product_id, category_name, snapshot_date, stored_revenue, full_revenue,
  CASE WHEN NOT has_stored THEN 'missing' WHEN NOT has_full THEN 'extra' ELSE 'changed' END AS problem
FROM sides
WHERE NOT has_stored OR NOT has_full OR (stored_revenue IS NULL) <> (full_revenue IS NULL) OR abs(stored_revenue - full_revenue) > 0.005
