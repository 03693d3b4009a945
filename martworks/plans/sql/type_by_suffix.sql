-- Relational type of each shop-table column: name suffix first, then the column's data type.
SELECT table_name, column_name,
  CASE WHEN suffix(lower(column_name), 'day') OR suffix(lower(column_name), '_date') THEN 'DATE'
       WHEN suffix(lower(column_name), '_at') THEN 'TIMESTAMP'
       WHEN suffix(lower(column_name), 'amount') OR suffix(lower(column_name), '_price') THEN 'REAL'
       WHEN data_type = 'VARCHAR' THEN 'VARCHAR(255)'
       WHEN data_type = 'BIGINT' THEN 'BIGINT'
       WHEN data_type = 'INTEGER' THEN 'INTEGER'
       WHEN data_type = 'DOUBLE' THEN 'DOUBLE PRECISION'
       WHEN data_type = 'BOOLEAN' THEN 'BOOLEAN'
       WHEN data_type = 'DATE' THEN 'DATE'
       WHEN data_type IN ('TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'TIMESTAMP'
       ELSE 'TEXT' END AS db_type
FROM information_schema.columns
WHERE table_name IN ('customers', 'transactions', 'payments', 'products')
