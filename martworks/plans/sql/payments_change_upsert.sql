SELECT * FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY run_date DESC, updated_at DESC) = 1)
