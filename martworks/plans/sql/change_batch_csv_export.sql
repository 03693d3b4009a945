SELECT customer_id, name, email, birthday, phone_number, address, join_date, created_at, updated_at, run_date
FROM customers
