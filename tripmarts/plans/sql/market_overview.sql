-- Fare measures and operator shares by month, borough, operator and category.
, grouped AS (
    SELECT f.pickup_month, z.borough, f.operator, f.service_category,
           CAST(count(*) AS BIGINT) AS completed_trips,
           sum(f.fare_amount) AS observed_fare,
           CAST(count(f.fare_amount) AS BIGINT) AS fare_trip_count,
           sum(CASE WHEN f.trip_miles > 0 THEN f.trip_miles END) AS paid_miles
    FROM fct f JOIN dim_zone z ON z.zone_id = f.pickup_zone_id
    GROUP BY ALL
)
SELECT md5(concat_ws('|', strftime(pickup_month, '%Y-%m-%d'), borough, operator)) AS market_grain_key,
       pickup_month, borough, operator, service_category, completed_trips, observed_fare, fare_trip_count,
       paid_miles,
       observed_fare / nullif(fare_trip_count, 0) AS avg_observed_fare,
       observed_fare / nullif(paid_miles, 0) AS fare_per_paid_mile,
       completed_trips / CAST(sum(completed_trips) OVER (PARTITION BY pickup_month, borough) AS DOUBLE)
           AS completed_trip_share
FROM grouped
