SELECT customer_id, customer_name, email, birth_date, phone_number, join_date,
  CASE
  WHEN year(DATE '2025-12-31') - year(birth_date) < 18 THEN 'Under 18'
  WHEN year(DATE '2025-12-31') - year(birth_date) BETWEEN 18 AND 24 THEN '18-24'
  WHEN year(DATE '2025-12-31') - year(birth_date) BETWEEN 25 AND 34 THEN '25-34'
  WHEN year(DATE '2025-12-31') - year(birth_date) BETWEEN 35 AND 44 THEN '35-44'
  WHEN year(DATE '2025-12-31') - year(birth_date) BETWEEN 45 AND 54 THEN '45-54'
  WHEN year(DATE '2025-12-31') - year(birth_date) BETWEEN 55 AND 64 THEN '55-64'
  ELSE 'Above 65' END AS age_group, CASE
  WHEN date_diff('day', join_date, DATE '2025-12-31') < 30 THEN 'new'
  WHEN date_diff('day', join_date, DATE '2025-12-31') < 90 THEN 'recent'
  WHEN date_diff('day', join_date, DATE '2025-12-31') < 365 THEN 'active'
  ELSE 'loyal' END AS customer_status, updated_at, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT customer_id, name AS customer_name, email, birthday AS birth_date, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS phone_number,
  address, join_date, created_at, updated_at FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, updated_at DESC) = 1))
