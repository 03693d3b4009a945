SELECT * FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, updated_at DESC) = 1)
