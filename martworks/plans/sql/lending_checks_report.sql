WITH flat AS (WITH parsed AS (
  SELECT fetch_time,
    trim(json_extract_string(body, '$.content.disburseAmountTotal')) AS disburse_amount_total,
    trim(json_extract_string(body, '$.content.disburseAmountThisYear')) AS disburse_amount_this_year,
    trim(json_extract_string(body, '$.content.outstandingLoanPrincipalTotal')) AS outstanding_loan_principal_total,
    trim(json_extract_string(body, '$.content.borrowerCountTotal')) AS borrower_count_total,
    trim(json_extract_string(body, '$.content.disburseAmountLastMonth')) AS disburse_amount_last_month,
    trim(json_extract_string(body, '$.content.lenderCountTotal')) AS lender_count_total,
    trim(json_extract_string(body, '$.content.lenderCountYear')) AS lender_count_year,
    trim(json_extract_string(body, '$.content.lenderCountMonth')) AS lender_count_month,
    trim(json_extract_string(body, '$.content.borrowerCountYear')) AS borrower_count_year,
    trim(json_extract_string(body, '$.content.borrowerCountMonth')) AS borrower_count_month
  FROM lending_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.content') = 'OBJECT')
SELECT CAST(trunc(CAST(disburse_amount_total AS DECIMAL(38,6))) AS BIGINT) AS disburse_amount_total,
  CAST(trunc(CAST(disburse_amount_this_year AS DECIMAL(38,6))) AS BIGINT) AS disburse_amount_this_year,
  CAST(trunc(CAST(outstanding_loan_principal_total AS DECIMAL(38,6))) AS BIGINT) AS outstanding_loan_principal_total,
  CAST(trunc(CAST(borrower_count_total AS DECIMAL(38,6))) AS BIGINT) AS borrower_count_total,
  CAST(trunc(CAST(disburse_amount_last_month AS DECIMAL(38,6))) AS BIGINT) AS disburse_amount_last_month,
  CAST(trunc(CAST(lender_count_total AS DECIMAL(38,6))) AS BIGINT) AS lender_count_total,
  CAST(trunc(CAST(lender_count_year AS DECIMAL(38,6))) AS BIGINT) AS lender_count_year,
  CAST(trunc(CAST(lender_count_month AS DECIMAL(38,6))) AS BIGINT) AS lender_count_month,
  CAST(trunc(CAST(borrower_count_year AS DECIMAL(38,6))) AS BIGINT) AS borrower_count_year,
  CAST(trunc(CAST(borrower_count_month AS DECIMAL(38,6))) AS BIGINT) AS borrower_count_month,
  fetch_time, CAST(fetch_time + INTERVAL 7 HOUR AS DATE) AS data_period
FROM parsed WHERE regexp_full_match(COALESCE(disburse_amount_total, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(disburse_amount_this_year, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(outstanding_loan_principal_total, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(borrower_count_total, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(disburse_amount_last_month, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(lender_count_total, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(lender_count_year, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(lender_count_month, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(borrower_count_year, ''), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(COALESCE(borrower_count_month, ''), '-?[0-9]+(\.[0-9]+)?')),
stored AS (SELECT * FROM flat WHERE data_period < DATE '2025-01-01'),
prep AS (SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM stored
UNION ALL
SELECT *, CAST(now() AS TIMESTAMP) FROM flat
WHERE data_period > COALESCE((SELECT MAX(data_period) FROM stored), DATE '0001-01-01'))
SELECT 'prep_lending_statistics' AS model, 'disburse_amount_total' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE disburse_amount_total IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'disburse_amount_this_year' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE disburse_amount_this_year IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'outstanding_loan_principal_total' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE outstanding_loan_principal_total IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'borrower_count_total' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE borrower_count_total IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'disburse_amount_last_month' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE disburse_amount_last_month IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'lender_count_total' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lender_count_total IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'lender_count_year' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lender_count_year IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'lender_count_month' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lender_count_month IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'borrower_count_year' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE borrower_count_year IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'borrower_count_month' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE borrower_count_month IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'fetch_time' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE fetch_time IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'data_period' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE data_period IS NULL) AS BIGINT) AS failures FROM prep
UNION ALL SELECT 'prep_lending_statistics' AS model, 'processed_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE processed_at IS NULL) AS BIGINT) AS failures FROM prep
