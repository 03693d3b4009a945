WITH prepared AS (SELECT customer_id, name AS customer_name, email, birthday AS birth_date, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS phone_number,
  address, join_date, created_at, updated_at, run_date FROM customers),
versions AS (SELECT * FROM prepared QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY run_date DESC) = 1),
marked AS (SELECT *, row(customer_name, email, birth_date, phone_number, address, join_date) AS state,
    lag(row(customer_name, email, birth_date, phone_number, address, join_date)) OVER w AS before, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
states AS (SELECT * FROM marked WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT customer_id, customer_name, email, birth_date, phone_number, address, join_date, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
