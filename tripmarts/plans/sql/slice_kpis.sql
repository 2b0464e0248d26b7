-- Headline figures with no filter.
SELECT CAST(coalesce(sum(completed_trips), 0) AS BIGINT) AS completed_trips,
       (SELECT CAST(count(*) AS BIGINT) FROM mart_zones) AS ranked_zones,
       sum(coalesce(observed_fare, 0)) / nullif(sum(coalesce(fare_trip_count, 0)), 0) AS avg_observed_fare,
       CAST(count(DISTINCT operator) AS BIGINT) AS operators,
       min(pickup_month) AS first_month, max(pickup_month) AS last_month
FROM mart_market
