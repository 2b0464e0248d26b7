-- Taxi columns renamed and cast, every row kept.
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       tpep_pickup_datetime AS pickup_at,
       tpep_dropoff_datetime AS dropoff_at,
       CAST(PULocationID AS INTEGER) AS pickup_zone_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
       CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
       CAST(payment_type AS INTEGER) AS payment_type,
       trip_distance AS trip_miles,
       fare_amount, tip_amount, tolls_amount, total_amount, source_file, source_row_number
FROM yellow_trips
