-- Waits of the app rows that staging keeps, its rules restated on the raw columns.
WITH kept AS (
    SELECT CAST(PULocationID AS INTEGER) AS pickup_zone_id,
           CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
                ELSE 'Other HVFHS' END AS operator,
           CASE WHEN request_datetime <= pickup_datetime THEN
               (epoch(date_trunc('second', pickup_datetime)) - epoch(date_trunc('second', request_datetime))) / 60.0 END AS wait
    FROM fhvhv_trips
    WHERE dropoff_datetime > pickup_datetime AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
      AND trip_miles BETWEEN 0 AND 200 AND base_passenger_fare >= 0
      AND pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
)
SELECT pickup_zone_id, operator, CAST(count(*) AS BIGINT) AS completed_trips, CAST(count(wait) AS BIGINT) AS timed_trips,
       quantile_cont(wait, 0.5) AS median_wait_minutes, quantile_cont(wait, 0.9) AS p90_wait_minutes
FROM kept GROUP BY ALL
