-- Declared checks of every cab-trip model over all periods: failures per (model, column, check).
WITH fct AS (SELECT *, CAST(now() AS TIMESTAMP) AS processed_at FROM (SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, ratecode_id, pu_location_id AS pickup_location_id,
  do_location_id AS dropoff_location_id, CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(payment_type AS BIGINT) AS payment_id,
  CAST(trip_type AS BIGINT) AS trip_id, congestion_surcharge, cbd_congestion_fee, data_period, DATE '2026-01-05' AS run_date
  FROM (SELECT CAST(VendorID AS BIGINT) AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
  CAST(CASE WHEN RatecodeID IS NULL OR (lower(CAST(RatecodeID AS VARCHAR)) LIKE '%nan%') THEN 99 ELSE RatecodeID END AS BIGINT) AS ratecode_id,
  PULocationID AS pu_location_id, DOLocationID AS do_location_id,
  CAST(CASE WHEN (lower(CAST(passenger_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE trunc(passenger_count) END AS INTEGER) AS passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  CAST(trunc(CASE WHEN payment_type IS NULL OR (lower(CAST(payment_type AS VARCHAR)) LIKE '%nan%') THEN 5 ELSE payment_type END) AS INTEGER) AS payment_type,
  CAST(trunc(CASE WHEN trip_type IS NULL OR (lower(CAST(trip_type AS VARCHAR)) LIKE '%nan%') THEN 1 ELSE trip_type END) AS INTEGER) AS trip_type,
  congestion_surcharge, cbd_congestion_fee, CAST(file_month || '-01' AS DATE) AS data_period
FROM trips WHERE fare_amount > 0 AND NOT (lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%') AND total_amount > 0 AND NOT (lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%')
  AND trip_distance > 0 AND NOT (lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%')))),
vendors AS (SELECT * FROM (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'Curb Mobility, LLC'), (3, 'Myle Technologies Inc')) t(vendor_id, vendor_name)),
ratecodes AS (SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Null/Unknown')) t(ratecode_id, ratecode_type)),
payment_types AS (SELECT * FROM (VALUES (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) t(payment_id, payment_type)),
trip_types AS (SELECT * FROM (VALUES (1, 'Street-hail'), (2, 'Dispatch')) t(trip_id, trip_type)),
zones AS (SELECT * FROM (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones)),
vpm AS (SELECT f.vendor_id, v.vendor_name, AVG(fare_amount) AS avg_fare, SUM(trip_distance) AS total_distance,
  COUNT(*) AS trip_count, MIN(tip_amount) AS min_tips, MAX(tip_amount) AS max_tips, SUM(tip_amount) AS total_tips_earned,
  SUM(total_amount) AS total_revenue, data_period, CAST(now() AS TIMESTAMP) AS processed_at
FROM (SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, ratecode_id, pu_location_id AS pickup_location_id,
  do_location_id AS dropoff_location_id, CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(payment_type AS BIGINT) AS payment_id,
  CAST(trip_type AS BIGINT) AS trip_id, congestion_surcharge, cbd_congestion_fee, data_period, DATE '2026-01-05' AS run_date
  FROM (SELECT CAST(VendorID AS BIGINT) AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
  CAST(CASE WHEN RatecodeID IS NULL OR (lower(CAST(RatecodeID AS VARCHAR)) LIKE '%nan%') THEN 99 ELSE RatecodeID END AS BIGINT) AS ratecode_id,
  PULocationID AS pu_location_id, DOLocationID AS do_location_id,
  CAST(CASE WHEN (lower(CAST(passenger_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE trunc(passenger_count) END AS INTEGER) AS passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  CAST(trunc(CASE WHEN payment_type IS NULL OR (lower(CAST(payment_type AS VARCHAR)) LIKE '%nan%') THEN 5 ELSE payment_type END) AS INTEGER) AS payment_type,
  CAST(trunc(CASE WHEN trip_type IS NULL OR (lower(CAST(trip_type AS VARCHAR)) LIKE '%nan%') THEN 1 ELSE trip_type END) AS INTEGER) AS trip_type,
  congestion_surcharge, cbd_congestion_fee, CAST(file_month || '-01' AS DATE) AS data_period
FROM trips WHERE fare_amount > 0 AND NOT (lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%') AND total_amount > 0 AND NOT (lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%')
  AND trip_distance > 0 AND NOT (lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%'))) f JOIN (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'Curb Mobility, LLC'), (3, 'Myle Technologies Inc')) v(vendor_id, vendor_name)
  ON f.vendor_id = v.vendor_id GROUP BY f.vendor_id, v.vendor_name, data_period),
top3 AS (SELECT pickup_location_id, borough, zone, trip_count, total_revenue, total_distance, avg_fare, total_tips_earned,
  revenue_per_mile, data_period, CAST(zone_rank AS INTEGER) AS zone_rank, CAST(now() AS TIMESTAMP) AS processed_at FROM (
  SELECT f.pickup_location_id, z.borough, z.zone, COUNT(*) AS trip_count, SUM(total_amount) AS total_revenue,
    SUM(trip_distance) AS total_distance, AVG(fare_amount) AS avg_fare, SUM(tip_amount) AS total_tips_earned,
    CASE WHEN SUM(trip_distance) = 0 THEN NULL ELSE SUM(total_amount) / SUM(trip_distance) END AS revenue_per_mile, f.data_period,
    row_number() OVER (PARTITION BY f.data_period ORDER BY COUNT(*) DESC, f.pickup_location_id) AS zone_rank
  FROM (SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, ratecode_id, pu_location_id AS pickup_location_id,
  do_location_id AS dropoff_location_id, CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(payment_type AS BIGINT) AS payment_id,
  CAST(trip_type AS BIGINT) AS trip_id, congestion_surcharge, cbd_congestion_fee, data_period, DATE '2026-01-05' AS run_date
  FROM (SELECT CAST(VendorID AS BIGINT) AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
  CAST(CASE WHEN RatecodeID IS NULL OR (lower(CAST(RatecodeID AS VARCHAR)) LIKE '%nan%') THEN 99 ELSE RatecodeID END AS BIGINT) AS ratecode_id,
  PULocationID AS pu_location_id, DOLocationID AS do_location_id,
  CAST(CASE WHEN (lower(CAST(passenger_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE trunc(passenger_count) END AS INTEGER) AS passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  CAST(trunc(CASE WHEN payment_type IS NULL OR (lower(CAST(payment_type AS VARCHAR)) LIKE '%nan%') THEN 5 ELSE payment_type END) AS INTEGER) AS payment_type,
  CAST(trunc(CASE WHEN trip_type IS NULL OR (lower(CAST(trip_type AS VARCHAR)) LIKE '%nan%') THEN 1 ELSE trip_type END) AS INTEGER) AS trip_type,
  congestion_surcharge, cbd_congestion_fee, CAST(file_month || '-01' AS DATE) AS data_period
FROM trips WHERE fare_amount > 0 AND NOT (lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%') AND total_amount > 0 AND NOT (lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%')
  AND trip_distance > 0 AND NOT (lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%'))) f JOIN (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones) z ON f.pickup_location_id = z.location_id GROUP BY f.pickup_location_id, z.borough, z.zone, f.data_period)
WHERE zone_rank <= 3)
SELECT 'fct_trips' AS model, 'vendor_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'lpep_pickup_datetime' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'lpep_dropoff_datetime' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'ratecode_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ratecode_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'pickup_location_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'trip_distance' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'fare_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'total_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'payment_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'trip_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'data_period' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE data_period IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'run_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'fct_trips' AS model, 'processed_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE processed_at IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'vendor_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'lpep_pickup_datetime' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'lpep_dropoff_datetime' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'ratecode_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ratecode_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'pickup_location_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'trip_distance' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'fare_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'total_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'payment_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'trip_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'data_period' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE data_period IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'prep_trips' AS model, 'run_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE run_date IS NULL) AS BIGINT) AS failures FROM fct
UNION ALL SELECT 'dim_vendors' AS model, 'vendor_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM vendors
UNION ALL SELECT 'dim_vendors' AS model, 'vendor_name' AS column_name, 'accepted_values' AS check_name, CAST(count(*) FILTER (WHERE vendor_name IS NOT NULL AND vendor_name NOT IN ('Creative Mobile Technologies, LLC', 'Curb Mobility, LLC', 'Myle Technologies Inc')) AS BIGINT) AS failures FROM vendors
UNION ALL SELECT 'dim_ratecode' AS model, 'ratecode_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE ratecode_id IS NULL) AS BIGINT) AS failures FROM ratecodes
UNION ALL SELECT 'dim_ratecode' AS model, 'ratecode_type' AS column_name, 'accepted_values' AS check_name, CAST(count(*) FILTER (WHERE ratecode_type IS NOT NULL AND ratecode_type NOT IN ('Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare', 'Group ride', 'Null/Unknown')) AS BIGINT) AS failures FROM ratecodes
UNION ALL SELECT 'dim_payment_type' AS model, 'payment_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS failures FROM payment_types
UNION ALL SELECT 'dim_payment_type' AS model, 'payment_type' AS column_name, 'accepted_values' AS check_name, CAST(count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('Flex Fare trip', 'Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip')) AS BIGINT) AS failures FROM payment_types
UNION ALL SELECT 'dim_trip_type' AS model, 'trip_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS failures FROM trip_types
UNION ALL SELECT 'dim_trip_type' AS model, 'trip_type' AS column_name, 'accepted_values' AS check_name, CAST(count(*) FILTER (WHERE trip_type IS NOT NULL AND trip_type NOT IN ('Street-hail', 'Dispatch')) AS BIGINT) AS failures FROM trip_types
UNION ALL SELECT 'prep_taxi_zone' AS model, 'location_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS failures FROM zones
UNION ALL SELECT 'prep_taxi_zone' AS model, 'borough' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE borough IS NULL) AS BIGINT) AS failures FROM zones
UNION ALL SELECT 'prep_taxi_zone' AS model, 'location_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT location_id FROM zones WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_taxi_zone' AS model, 'location_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS failures FROM zones
UNION ALL SELECT 'dim_taxi_zone' AS model, 'borough' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE borough IS NULL) AS BIGINT) AS failures FROM zones
UNION ALL SELECT 'dim_taxi_zone' AS model, 'location_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT location_id FROM zones WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1)
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'vendor_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'avg_fare' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE avg_fare IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'total_distance' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_distance IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'trip_count' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_count IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_revenue IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'data_period' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE data_period IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'processed_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE processed_at IS NULL) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'vendor_performance_monthly' AS model, 'vendor_name' AS column_name, 'accepted_values' AS check_name, CAST(count(*) FILTER (WHERE vendor_name IS NOT NULL AND vendor_name NOT IN ('Creative Mobile Technologies, LLC', 'Curb Mobility, LLC', 'Myle Technologies Inc')) AS BIGINT) AS failures FROM vpm
UNION ALL SELECT 'top_3_zone_performance' AS model, 'pickup_location_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'borough' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE borough IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'trip_count' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE trip_count IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_revenue IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'total_distance' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_distance IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'avg_fare' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE avg_fare IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'data_period' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE data_period IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'zone_rank' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE zone_rank IS NULL) AS BIGINT) AS failures FROM top3
UNION ALL SELECT 'top_3_zone_performance' AS model, 'processed_at' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE processed_at IS NULL) AS BIGINT) AS failures FROM top3
