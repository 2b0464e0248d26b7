-- Fare measures and average total by month, operator and category.
, grouped AS (
    SELECT pickup_month, operator, service_category,
           CAST(count(*) AS BIGINT) AS completed_trips,
           sum(fare_amount) AS observed_fare,
           CAST(count(fare_amount) AS BIGINT) AS fare_trip_count,
           sum(CASE WHEN trip_miles > 0 THEN trip_miles END) AS paid_miles,
           avg(total_amount) AS avg_observed_total
    FROM fct
    GROUP BY ALL
)
SELECT md5(concat_ws('|', strftime(pickup_month, '%Y-%m-%d'), operator)) AS fare_grain_key,
       pickup_month, operator, service_category, completed_trips, observed_fare, fare_trip_count, paid_miles,
       observed_fare / nullif(fare_trip_count, 0) AS avg_observed_fare,
       observed_fare / nullif(paid_miles, 0) AS fare_per_paid_mile,
       avg_observed_total
FROM grouped
