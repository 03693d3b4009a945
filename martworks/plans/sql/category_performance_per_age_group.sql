SELECT age_group, category_name, SUM(total_amount) AS total_revenue, CAST(now() AS TIMESTAMP) AS processed_at
FROM (SELECT t.total_amount, c.category_name, CASE
  WHEN year(DATE '2025-12-31') - year(d.birth_date) < 18 THEN 'Under 18'
  WHEN year(DATE '2025-12-31') - year(d.birth_date) BETWEEN 18 AND 24 THEN '18-24'
  WHEN year(DATE '2025-12-31') - year(d.birth_date) BETWEEN 25 AND 34 THEN '25-34'
  WHEN year(DATE '2025-12-31') - year(d.birth_date) BETWEEN 35 AND 44 THEN '35-44'
  WHEN year(DATE '2025-12-31') - year(d.birth_date) BETWEEN 45 AND 54 THEN '45-54'
  WHEN year(DATE '2025-12-31') - year(d.birth_date) BETWEEN 55 AND 64 THEN '55-64'
  ELSE 'Above 65' END AS age_group
  FROM (SELECT trx_id AS transaction_id, customer_id, product_id, unit_price, quantity, total_amount, created_at, updated_at
  FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY run_date DESC, updated_at DESC) = 1)) t JOIN (SELECT product_id, product_name, category_id, price, created_at, updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1) p ON t.product_id = p.product_id
  JOIN (SELECT DISTINCT category_id, category_name FROM products) c ON p.category_id = c.category_id
  JOIN (SELECT customer_id, name AS customer_name, email, birthday AS birth_date, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS phone_number,
  address, join_date, created_at, updated_at FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, updated_at DESC) = 1)) d ON t.customer_id = d.customer_id)
GROUP BY age_group, category_name ORDER BY total_revenue DESC
