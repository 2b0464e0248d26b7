-- Each corridor joined to its opposite direction.
, flows AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips, sum(fare_amount) / nullif(count(fare_amount), 0) AS fare, avg(trip_minutes) AS minutes
    FROM fct GROUP BY ALL
),
origins AS (SELECT pickup_zone_id, sum(trips) AS trips FROM flows GROUP BY ALL)
SELECT f.pickup_zone_id, f.dropoff_zone_id, CAST(f.trips AS BIGINT) AS completed_trips, CAST(coalesce(r.trips, 0) AS BIGINT) AS return_trips,
       f.trips / CAST(o.trips AS DOUBLE) AS origin_share, f.fare AS avg_observed_fare, f.minutes AS avg_trip_minutes
FROM flows f
JOIN origins o ON o.pickup_zone_id = f.pickup_zone_id
LEFT JOIN flows r ON r.pickup_zone_id = f.dropoff_zone_id AND r.dropoff_zone_id = f.pickup_zone_id
