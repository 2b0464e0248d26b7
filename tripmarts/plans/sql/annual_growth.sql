-- Trips per year with growth since the first year and over the year before.
SELECT c.pickup_year, c.completed_trips,
       (c.completed_trips - f.completed_trips) / CAST(f.completed_trips AS DOUBLE) AS growth_since_first_year,
       (c.completed_trips - p.completed_trips) / CAST(p.completed_trips AS DOUBLE) AS yoy_growth
FROM mart_concentration c
CROSS JOIN (SELECT completed_trips FROM mart_concentration ORDER BY pickup_year LIMIT 1) f
LEFT JOIN mart_concentration p ON p.pickup_year = c.pickup_year - 1
