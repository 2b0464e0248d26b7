-- Average fare and airport share per zone and year from the additive parts.
SELECT zone_id, pickup_year,
       observed_fare / nullif(fare_trip_count, 0) AS avg_observed_fare,
       airport_trips / CAST(nullif(completed_trips, 0) AS DOUBLE) AS airport_trip_share
FROM zone_year
