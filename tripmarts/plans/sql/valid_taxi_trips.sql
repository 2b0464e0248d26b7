-- Typed taxi rows passing the validity rules and the window.
SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
       CAST(PULocationID AS INTEGER) AS pickup_zone_id, CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
       CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count, CAST(payment_type AS INTEGER) AS payment_type,
       trip_distance AS trip_miles, fare_amount, tip_amount, tolls_amount, total_amount, source_file, source_row_number
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
  AND trip_distance BETWEEN 0 AND 200 AND fare_amount >= 0 AND total_amount >= 0
  AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01'
