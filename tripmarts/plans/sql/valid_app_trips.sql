-- Typed app rows passing the validity rules and the window.
SELECT hvfhs_license_num, pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at,
       CAST(PULocationID AS INTEGER) AS pickup_zone_id, CAST(DOLocationID AS INTEGER) AS dropoff_zone_id, trip_miles,
       base_passenger_fare AS fare_amount, tolls AS tolls_amount, sales_tax, congestion_surcharge, airport_fee,
       tips AS tip_amount, driver_pay, source_file, source_row_number
FROM fhvhv_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime
  AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
  AND trip_miles BETWEEN 0 AND 200 AND base_passenger_fare >= 0
  AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2026-01-01'
