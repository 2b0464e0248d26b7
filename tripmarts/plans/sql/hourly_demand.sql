-- Trips, observed days and trips per observed day by zone, weekday and hour.
, grouped AS (
    SELECT pickup_zone_id AS zone_id, pickup_day_of_week AS day_of_week, pickup_hour,
           CAST(count(*) AS BIGINT) AS completed_trips,
           CAST(count(DISTINCT date_key) AS BIGINT) AS observed_days,
           avg(fare_amount) AS avg_observed_fare
    FROM fct
    GROUP BY ALL
)
SELECT md5(concat_ws('|', zone_id, day_of_week, pickup_hour)) AS demand_grain_key,
       zone_id, day_of_week, pickup_hour, completed_trips, observed_days,
       completed_trips / CAST(observed_days AS DOUBLE) AS avg_completed_trips_per_observed_day,
       avg_observed_fare
FROM grouped
