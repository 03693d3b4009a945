WITH d AS (SELECT file_month, SUM(n - 1) AS duplicate_rows FROM (SELECT file_month, COUNT(*) AS n FROM trips GROUP BY VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, cbd_congestion_fee, file_month) GROUP BY 1)
SELECT t.file_month, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE fare_amount > 0 AND NOT (lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%') AND total_amount > 0 AND NOT (lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%') AND trip_distance > 0 AND NOT (lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%')) AS kept,
  COUNT(*) FILTER (WHERE trip_distance IS NULL OR (lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%') OR trip_distance <= 0) AS bad_distance,
  COUNT(*) FILTER (WHERE fare_amount IS NULL OR (lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%') OR fare_amount <= 0 OR total_amount IS NULL OR (lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%') OR total_amount <= 0) AS bad_amount,
  COUNT(*) FILTER (WHERE RatecodeID IS NULL) AS missing_codes,
  COUNT(*) FILTER (WHERE strftime(lpep_pickup_datetime, '%Y-%m') <> t.file_month) AS outside_month,
  COUNT(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS dropoff_before_pickup,
  ANY_VALUE(d.duplicate_rows) AS duplicate_rows
FROM trips t JOIN d ON t.file_month = d.file_month GROUP BY t.file_month
