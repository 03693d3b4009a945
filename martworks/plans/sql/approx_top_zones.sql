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
zone_counts AS (SELECT data_period, pickup_location_id, count(*) AS est_trips FROM fct GROUP BY data_period, pickup_location_id),
totals AS (SELECT data_period, sum(est_trips) AS n FROM zone_counts GROUP BY data_period)
SELECT z.data_period, z.pickup_location_id, CAST(z.est_trips AS BIGINT) AS est_trips
FROM zone_counts z JOIN totals t ON z.data_period = t.data_period
WHERE z.est_trips >= 0.05 * t.n
