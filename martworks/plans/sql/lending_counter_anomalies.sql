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
daily AS (SELECT data_period, disburse_amount_total, borrower_count_total, lender_count_total FROM flat
  QUALIFY row_number() OVER (PARTITION BY data_period ORDER BY fetch_time DESC, disburse_amount_total DESC, borrower_count_total DESC, lender_count_total DESC) = 1),
lagged AS (SELECT data_period, lag(data_period) OVER (ORDER BY data_period) AS prev_period,
    disburse_amount_total, lag(disburse_amount_total) OVER (ORDER BY data_period) AS p_disburse,
    borrower_count_total, lag(borrower_count_total) OVER (ORDER BY data_period) AS p_borrower,
    lender_count_total, lag(lender_count_total) OVER (ORDER BY data_period) AS p_lender
  FROM daily),
pairs AS (
  SELECT data_period, prev_period, 'disburse_amount_total' AS counter, disburse_amount_total AS value, p_disburse AS prev_value FROM lagged
  UNION ALL SELECT data_period, prev_period, 'borrower_count_total', borrower_count_total, p_borrower FROM lagged
  UNION ALL SELECT data_period, prev_period, 'lender_count_total', lender_count_total, p_lender FROM lagged)
SELECT data_period, prev_period, counter, value, prev_value, prev_value - value AS decrease
FROM pairs WHERE value < prev_value
