-- Month-borough groups whose shares miss one by more than the tolerance.
SELECT pickup_month, borough, sum(completed_trip_share) AS share_total
FROM mart_market GROUP BY pickup_month, borough HAVING abs(sum(completed_trip_share) - 1) > 1e-6
