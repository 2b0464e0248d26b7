-- Operator shares of trips within month and borough.
, grouped AS (
    SELECT f.pickup_month, z.borough, f.operator, CAST(count(*) AS BIGINT) AS completed_trips
    FROM fct f JOIN dim_zone z ON z.zone_id = f.pickup_zone_id
    GROUP BY ALL
)
SELECT pickup_month, borough, operator, completed_trips,
       completed_trips / CAST(sum(completed_trips) OVER (PARTITION BY pickup_month, borough) AS DOUBLE)
           AS completed_trip_share
FROM grouped
