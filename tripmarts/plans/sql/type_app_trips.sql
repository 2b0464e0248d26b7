-- App columns renamed and cast, every row kept.
SELECT hvfhs_license_num,
       pickup_datetime AS pickup_at,
       dropoff_datetime AS dropoff_at,
       CAST(PULocationID AS INTEGER) AS pickup_zone_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
       trip_miles,
       base_passenger_fare AS fare_amount,
       tolls AS tolls_amount,
       sales_tax, congestion_surcharge, airport_fee,
       tips AS tip_amount,
       driver_pay, source_file, source_row_number
FROM fhvhv_trips
