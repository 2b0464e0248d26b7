-- Calendar fields of each staged trip.
SELECT trip_id, pickup_at, pickup_date, pickup_month, pickup_year, pickup_day_of_week, pickup_hour
FROM conformed
