-- Warehouse layers restated in DuckDB SQL over the raw tables, for checking the Spark jobs.
-- Every query file that follows continues this WITH list.
WITH staged_taxi AS (
    SELECT
        md5('yellow|' || regexp_replace(source_file, '^.*/', '') || '|' || CAST(source_row_number AS VARCHAR)) AS trip_id,
        'yellow' AS service_type,
        'Yellow Taxi' AS operator,
        'Taxi' AS service_category,
        CAST(VendorID AS INTEGER) AS vendor_id,
        tpep_pickup_datetime AS pickup_at,
        tpep_dropoff_datetime AS dropoff_at,
        CAST(PULocationID AS INTEGER) AS pickup_zone_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
        CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
        CAST(payment_type AS INTEGER) AS payment_type,
        trip_distance AS trip_miles,
        fare_amount,
        tip_amount,
        tolls_amount,
        total_amount,
        CAST(NULL AS DOUBLE) AS driver_pay,
        (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_minutes
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND PULocationID BETWEEN 1 AND 265
      AND DOLocationID BETWEEN 1 AND 265
      AND trip_distance BETWEEN 0 AND 200
      AND fare_amount >= 0
      AND total_amount >= 0
      AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
),
staged_app AS (
    SELECT
        md5('fhvhv|' || regexp_replace(source_file, '^.*/', '') || '|' || CAST(source_row_number AS VARCHAR)) AS trip_id,
        'fhvhv' AS service_type,
        CASE hvfhs_license_num
            WHEN 'HV0002' THEN 'Juno'
            WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via'
            WHEN 'HV0005' THEN 'Lyft'
            ELSE 'Other HVFHS'
        END AS operator,
        'HVFHS' AS service_category,
        CAST(NULL AS INTEGER) AS vendor_id,
        pickup_datetime AS pickup_at,
        dropoff_datetime AS dropoff_at,
        CAST(PULocationID AS INTEGER) AS pickup_zone_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_zone_id,
        CAST(NULL AS INTEGER) AS passenger_count,
        CAST(NULL AS INTEGER) AS payment_type,
        trip_miles,
        base_passenger_fare AS fare_amount,
        tips AS tip_amount,
        tolls AS tolls_amount,
        coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(sales_tax, 0)
            + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0) AS total_amount,
        driver_pay,
        (epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 60.0 AS trip_minutes
    FROM fhvhv_trips
    WHERE pickup_datetime IS NOT NULL
      AND dropoff_datetime > pickup_datetime
      AND PULocationID BETWEEN 1 AND 265
      AND DOLocationID BETWEEN 1 AND 265
      AND trip_miles BETWEEN 0 AND 200
      AND base_passenger_fare >= 0
      AND pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
      AND pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
),
staged AS (
    SELECT * FROM staged_taxi
    UNION ALL BY NAME
    SELECT * FROM staged_app
),
conformed AS (
    SELECT
        *,
        CAST(pickup_at AS DATE) AS pickup_date,
        CAST(date_trunc('month', pickup_at) AS DATE) AS pickup_month,
        CAST(year(pickup_at) AS INTEGER) AS pickup_year,
        CAST(dayofweek(pickup_at) AS INTEGER) AS pickup_day_of_week,
        CAST(hour(pickup_at) AS INTEGER) AS pickup_hour,
        CASE WHEN trip_minutes > 0 THEN trip_miles / (trip_minutes / 60.0) END AS speed_mph,
        CASE WHEN trip_miles > 0 THEN fare_amount / trip_miles END AS fare_per_mile,
        (pickup_zone_id IN (1, 132, 138) OR dropoff_zone_id IN (1, 132, 138)) AS is_airport_trip
    FROM staged
),
fct AS (
    SELECT
        trip_id,
        md5(service_type || '|' || operator) AS service_key,
        pickup_date AS date_key,
        pickup_zone_id, dropoff_zone_id, service_type, operator, service_category,
        pickup_at, dropoff_at, pickup_month, pickup_year, pickup_day_of_week, pickup_hour,
        trip_miles, trip_minutes, speed_mph, fare_amount, total_amount, driver_pay, fare_per_mile,
        is_airport_trip
    FROM conformed
),
dim_zone AS (
    SELECT
        CAST(LocationID AS INTEGER) AS zone_id,
        Borough AS borough,
        Zone AS zone_name,
        service_zone,
        LocationID IN (1, 132, 138) AS is_airport_zone
    FROM taxi_zones
    WHERE LocationID BETWEEN 1 AND 265
),
zone_year AS (
    SELECT
        pickup_zone_id AS zone_id,
        pickup_year,
        CAST(count(*) AS BIGINT) AS completed_trips,
        sum(fare_amount) AS observed_fare,
        CAST(count(fare_amount) AS BIGINT) AS fare_trip_count,
        CAST(count(*) FILTER (WHERE is_airport_trip) AS BIGINT) AS airport_trips
    FROM conformed
    GROUP BY ALL
),
mart_market AS (
    SELECT md5(concat_ws('|', strftime(pickup_month, '%Y-%m-%d'), borough, operator)) AS market_grain_key,
           pickup_month, borough, operator, service_category, completed_trips, observed_fare, fare_trip_count,
           paid_miles,
           observed_fare / nullif(fare_trip_count, 0) AS avg_observed_fare,
           observed_fare / nullif(paid_miles, 0) AS fare_per_paid_mile,
           completed_trips / CAST(sum(completed_trips) OVER (PARTITION BY pickup_month, borough) AS DOUBLE)
               AS completed_trip_share
    FROM (
        SELECT f.pickup_month, z.borough, f.operator, f.service_category,
               CAST(count(*) AS BIGINT) AS completed_trips, sum(f.fare_amount) AS observed_fare,
               CAST(count(f.fare_amount) AS BIGINT) AS fare_trip_count,
               sum(CASE WHEN f.trip_miles > 0 THEN f.trip_miles END) AS paid_miles
        FROM fct f JOIN dim_zone z ON z.zone_id = f.pickup_zone_id
        GROUP BY ALL
    ) g
),
mart_hourly AS (
    SELECT md5(concat_ws('|', zone_id, day_of_week, pickup_hour)) AS demand_grain_key, zone_id, day_of_week,
           pickup_hour, completed_trips, observed_days,
           completed_trips / CAST(observed_days AS DOUBLE) AS avg_completed_trips_per_observed_day, avg_observed_fare
    FROM (
        SELECT pickup_zone_id AS zone_id, pickup_day_of_week AS day_of_week, pickup_hour,
               CAST(count(*) AS BIGINT) AS completed_trips, CAST(count(DISTINCT date_key) AS BIGINT) AS observed_days,
               avg(fare_amount) AS avg_observed_fare
        FROM fct GROUP BY ALL
    ) g
),
mart_concentration AS (
    SELECT pickup_year, round(sum(share * share) * 10000, 0) AS completed_trip_hhi,
           CAST(sum(n) AS BIGINT) AS completed_trips
    FROM (
        SELECT pickup_year, n, n / CAST(sum(n) OVER (PARTITION BY pickup_year) AS DOUBLE) AS share
        FROM (SELECT pickup_year, operator, count(*) AS n FROM fct GROUP BY ALL) o
    ) s
    GROUP BY pickup_year
),
mart_zones AS (
    SELECT c.zone_id, z.borough, z.zone_name, c.pickup_year AS analysis_year,
           round(c.a, 2) AS activity_component, round(c.g, 2) AS growth_component,
           round(c.f, 2) AS fare_component, round(c.p, 2) AS airport_component,
           round(0.35 * c.a + 0.30 * c.g + 0.20 * c.f + 0.15 * c.p, 2) AS opportunity_score
    FROM (
        SELECT *,
            100.0 * percent_rank() OVER (ORDER BY completed_trips ASC NULLS LAST) AS a,
            100.0 * percent_rank() OVER (ORDER BY coalesce(growth, 0) ASC NULLS LAST) AS g,
            100.0 * percent_rank() OVER (ORDER BY avg_fare ASC NULLS LAST) AS f,
            100.0 * percent_rank() OVER (ORDER BY airport_share ASC NULLS LAST) AS p
        FROM (
            SELECT l.zone_id, l.pickup_year, l.completed_trips,
                   (l.completed_trips - p.completed_trips) / CAST(p.completed_trips AS DOUBLE) AS growth,
                   l.observed_fare / nullif(l.fare_trip_count, 0) AS avg_fare,
                   l.airport_trips / CAST(l.completed_trips AS DOUBLE) AS airport_share
            FROM zone_year l
            LEFT JOIN zone_year p ON p.zone_id = l.zone_id AND p.pickup_year = l.pickup_year - 1
            WHERE l.pickup_year = (SELECT max(pickup_year) FROM zone_year)
        ) pop
    ) c
    JOIN dim_zone z ON z.zone_id = c.zone_id
)
