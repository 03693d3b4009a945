SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT customer_id, name AS customer_name, email, birthday AS birth_date, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS phone_number,
  address, join_date, created_at, updated_at FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, updated_at DESC) = 1))
