-- Speed and fare per mile of each staged trip.
SELECT trip_id, service_type, trip_miles, trip_minutes, fare_amount, speed_mph, fare_per_mile
FROM conformed
