-- Whole-period share of trips per borough.
SELECT borough, CAST(sum(completed_trips) AS BIGINT) AS completed_trips,
       sum(completed_trips) / CAST(sum(sum(completed_trips)) OVER () AS DOUBLE) AS trip_share
FROM mart_market GROUP BY borough
