-- Airport flag of each staged trip.
SELECT trip_id, service_type, pickup_zone_id, dropoff_zone_id, is_airport_trip
FROM conformed
