-- Values outside their accepted lists.
SELECT 'taxi_operator' AS check_name, operator AS value, CAST(count(*) AS BIGINT) AS rows
FROM staged_taxi WHERE operator <> 'Yellow Taxi' GROUP BY ALL
UNION ALL
SELECT 'app_operator', operator, count(*) FROM staged_app
WHERE operator NOT IN ('Uber', 'Lyft', 'Juno', 'Via', 'Other HVFHS') GROUP BY ALL
UNION ALL
SELECT 'service_category', service_category, count(*) FROM conformed
WHERE service_category NOT IN ('Taxi', 'HVFHS') GROUP BY ALL
UNION ALL
SELECT 'pickup_hour', CAST(pickup_hour AS VARCHAR), count(*) FROM conformed
WHERE pickup_hour NOT BETWEEN 0 AND 23 GROUP BY ALL
UNION ALL
SELECT 'data_mode', data_mode, count(*) FROM load_runs
WHERE data_mode IS NOT NULL AND data_mode NOT IN ('sample', 'local') GROUP BY ALL
