-- Average fares of each operator by kind of trip, joined pairwise.
, kinds AS (
    SELECT operator, pickup_zone_id, dropoff_zone_id, pickup_month, count(*) AS trips, avg(fare_amount) AS fare
    FROM fct WHERE fare_amount IS NOT NULL GROUP BY ALL
),
totals AS (SELECT operator, sum(trips) AS trips FROM kinds GROUP BY ALL),
pairs AS (
    SELECT a.operator, b.operator AS other_operator, sum(a.trips) AS trips, sum(a.trips * a.fare) / sum(a.trips) AS own,
           sum(a.trips * b.fare) / sum(a.trips) AS others
    FROM kinds a JOIN kinds b ON a.pickup_zone_id = b.pickup_zone_id AND a.dropoff_zone_id = b.dropoff_zone_id
        AND a.pickup_month = b.pickup_month AND a.operator <> b.operator
    GROUP BY ALL
)
SELECT p.operator, p.other_operator, CAST(p.trips AS BIGINT) AS matched_trips, p.trips / CAST(t.trips AS DOUBLE) AS matched_share,
       p.own AS avg_observed_fare, p.others AS other_avg_observed_fare, p.own - p.others AS fare_gap
FROM pairs p JOIN totals t ON t.operator = p.operator
