-- Fact trips with the borough of a known pickup zone.
SELECT f.trip_id, f.pickup_zone_id, f.pickup_month, f.operator, z.borough
FROM fct f JOIN dim_zone z ON z.zone_id = f.pickup_zone_id
