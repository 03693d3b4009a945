-- Day-by-day replay in closed form: a batch's rows reach the dimension when their updated_at is at or
-- after the greatest updated_at of all earlier batches; the last such batch of a customer wins.
WITH per_batch AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id, run_date ORDER BY updated_at DESC) = 1),
day_max AS (SELECT run_date, max(updated_at) AS m FROM customers GROUP BY run_date),
marks AS (SELECT run_date, max(m) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM day_max),
passed AS (SELECT p.* FROM per_batch p JOIN marks ON p.run_date = marks.run_date
  WHERE marks.mark IS NULL OR p.updated_at >= marks.mark),
final AS (SELECT * FROM passed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC) = 1)
SELECT customer_id, name AS customer_name, email, birthday AS birth_date, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS phone_number,
  address, join_date, created_at, updated_at
FROM final
