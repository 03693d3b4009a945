-- Landed statistics responses that give no row, with the first reason that applies.
WITH parsed AS (
  SELECT fetch_time, status_code, body,
    json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_type(body, '$.content') END AS content_type,
    trim(json_extract_string(body, '$.content.disburseAmountTotal')) AS c0,
    trim(json_extract_string(body, '$.content.disburseAmountThisYear')) AS c1,
    trim(json_extract_string(body, '$.content.outstandingLoanPrincipalTotal')) AS c2,
    trim(json_extract_string(body, '$.content.borrowerCountTotal')) AS c3,
    trim(json_extract_string(body, '$.content.disburseAmountLastMonth')) AS c4,
    trim(json_extract_string(body, '$.content.lenderCountTotal')) AS c5,
    trim(json_extract_string(body, '$.content.lenderCountYear')) AS c6,
    trim(json_extract_string(body, '$.content.lenderCountMonth')) AS c7,
    trim(json_extract_string(body, '$.content.borrowerCountYear')) AS c8,
    trim(json_extract_string(body, '$.content.borrowerCountMonth')) AS c9
  FROM lending_responses),
reasons AS (
  SELECT fetch_time, status_code,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN content_type IS DISTINCT FROM 'OBJECT' THEN 'no_content'
         WHEN c0 IS NULL OR c1 IS NULL OR c2 IS NULL OR c3 IS NULL OR c4 IS NULL OR c5 IS NULL OR c6 IS NULL OR c7 IS NULL OR c8 IS NULL OR c9 IS NULL THEN 'missing_counter'
         WHEN NOT regexp_full_match(c0, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c1, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c2, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c3, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c4, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c5, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c6, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c7, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c8, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(c9, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_counter' END AS reason
  FROM parsed)
SELECT fetch_time, status_code, reason FROM reasons WHERE reason IS NOT NULL
