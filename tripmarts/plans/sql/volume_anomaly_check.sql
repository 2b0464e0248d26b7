-- Monthly trips per service against the mean of the three months before (absent months as 0).
, monthly AS (
    SELECT service_type, pickup_month, CAST(count(*) AS BIGINT) AS trips,
           year(pickup_month) * 12 + month(pickup_month) AS m
    FROM fct GROUP BY service_type, pickup_month
),
based AS (
    SELECT *, CASE WHEN m - 3 >= min(m) OVER () THEN
               coalesce(sum(trips) OVER (PARTITION BY service_type ORDER BY m RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) / 3.0
           END AS baseline
    FROM monthly
)
SELECT service_type, pickup_month, trips, baseline,
       (trips - baseline) / nullif(baseline, 0) AS deviation,
       coalesce(abs((trips - baseline) / nullif(baseline, 0)) > 0.5, false) AS flagged
FROM based
