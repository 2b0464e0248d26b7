-- Busiest weekday-hour cell per zone.
SELECT zone_id, day_of_week, pickup_hour, completed_trips, avg_completed_trips_per_observed_day
FROM mart_hourly
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY completed_trips DESC, day_of_week, pickup_hour) = 1
