-- Raw rows staging drops, with the first rule each breaks.
, reasons AS (
    SELECT 'yellow' AS feed, source_file, source_row_number, tpep_pickup_datetime AS pickup_at,
        CASE
            WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
            WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_times'
            WHEN PULocationID IS NULL OR DOLocationID IS NULL OR PULocationID NOT BETWEEN 1 AND 265
                 OR DOLocationID NOT BETWEEN 1 AND 265 THEN 'bad_zone'
            WHEN trip_distance IS NULL OR trip_distance NOT BETWEEN 0 AND 200 THEN 'bad_distance'
            WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'bad_fare'
            WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_total'
            WHEN NOT (tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01')
                 THEN 'outside_window'
        END AS reason
    FROM yellow_trips
    UNION ALL
    SELECT 'fhvhv', source_file, source_row_number, pickup_datetime,
        CASE
            WHEN pickup_datetime IS NULL THEN 'missing_pickup'
            WHEN dropoff_datetime IS NULL OR dropoff_datetime <= pickup_datetime THEN 'bad_times'
            WHEN PULocationID IS NULL OR DOLocationID IS NULL OR PULocationID NOT BETWEEN 1 AND 265
                 OR DOLocationID NOT BETWEEN 1 AND 265 THEN 'bad_zone'
            WHEN trip_miles IS NULL OR trip_miles NOT BETWEEN 0 AND 200 THEN 'bad_distance'
            WHEN base_passenger_fare IS NULL OR base_passenger_fare < 0 THEN 'bad_fare'
            WHEN NOT (pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2026-01-01')
                 THEN 'outside_window'
        END
    FROM fhvhv_trips
)
SELECT * FROM reasons WHERE reason IS NOT NULL
