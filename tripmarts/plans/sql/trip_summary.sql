-- One-row headline of the fact.
SELECT CAST(count(*) AS BIGINT) AS completed_trips,
       CAST(count(DISTINCT operator) AS BIGINT) AS observed_operators,
       CAST(count(DISTINCT pickup_zone_id) AS BIGINT) AS active_pickup_zones,
       round(avg(fare_amount), 2) AS avg_observed_fare,
       min(pickup_at) AS period_start,
       max(pickup_at) AS period_end
FROM fct
