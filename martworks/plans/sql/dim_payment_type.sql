SELECT CAST(payment_id AS BIGINT) AS payment_id, payment_type
FROM (VALUES (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
  (6, 'Voided trip')) AS t(payment_id, payment_type)
