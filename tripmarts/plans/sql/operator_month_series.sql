-- Dense month-by-operator grid of the unfiltered rollup.
, rollup AS (
    SELECT pickup_month, operator, CAST(sum(completed_trips) AS BIGINT) AS completed_trips,
           sum(coalesce(observed_fare, 0)) / nullif(sum(coalesce(fare_trip_count, 0)), 0) AS avg_observed_fare
    FROM mart_market GROUP BY ALL
)
SELECT m.pickup_month, o.operator, coalesce(r.completed_trips, 0) AS completed_trips,
       CASE WHEN r.avg_observed_fare <> 0 THEN r.avg_observed_fare END AS avg_observed_fare
FROM (SELECT DISTINCT pickup_month FROM rollup) m
CROSS JOIN (SELECT DISTINCT operator FROM rollup) o
LEFT JOIN rollup r ON r.pickup_month = m.pickup_month AND r.operator = o.operator
