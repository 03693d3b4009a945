SELECT phone_number AS raw, CASE
  WHEN phone_number IS NULL THEN NULL
  WHEN phone_number LIKE '(%' THEN regexp_replace(phone_number, '[- ]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '+62%' THEN regexp_replace(phone_number, '[- ()]', '', 'g')
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '08%' THEN '+62' || substr(regexp_replace(phone_number, '[- ()]', '', 'g'), 2)
  WHEN regexp_replace(phone_number, '[- ()]', '', 'g') LIKE '62%' THEN '+' || regexp_replace(phone_number, '[- ()]', '', 'g')
  ELSE regexp_replace(phone_number, '[- ()]', '', 'g') END AS normalised, COUNT(*) AS rows FROM customers GROUP BY phone_number
