-- Trips of exactly the year before and growth, per zone and year.
SELECT c.zone_id, c.pickup_year, c.completed_trips,
       p.completed_trips AS prior_year_completed_trips,
       (c.completed_trips - p.completed_trips) / CAST(p.completed_trips AS DOUBLE) AS yoy_completed_trip_growth
FROM zone_year c
LEFT JOIN zone_year p ON p.zone_id = c.zone_id AND p.pickup_year = c.pickup_year - 1
