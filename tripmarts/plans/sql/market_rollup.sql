-- The unfiltered market mart re-aggregated to month and operator.
SELECT pickup_month, operator, CAST(sum(completed_trips) AS BIGINT) AS completed_trips,
       sum(coalesce(observed_fare, 0)) AS observed_fare, CAST(sum(coalesce(fare_trip_count, 0)) AS BIGINT) AS fare_trip_count,
       sum(coalesce(observed_fare, 0)) / nullif(sum(coalesce(fare_trip_count, 0)), 0) AS avg_observed_fare
FROM mart_market GROUP BY ALL
