SELECT d.customer_id, COUNT(t.transaction_id) AS orders, COALESCE(SUM(t.total_amount), 0) AS revenue,
  CASE WHEN COUNT(t.total_amount) > 0 THEN SUM(t.total_amount) / COUNT(t.total_amount) END AS avg_order,
  MIN(t.created_at) AS first_purchase, MAX(t.created_at) AS last_purchase
FROM (SELECT customer_id, name AS customer_name, email, birthday AS birth_date, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS phone_number,
  address, join_date, created_at, updated_at FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, updated_at DESC) = 1)) d LEFT JOIN (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)) t ON t.customer_id = d.customer_id GROUP BY d.customer_id
