-- Each licence code with its operator and raw row count.
SELECT hvfhs_license_num,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE 'Other HVFHS' END AS operator,
       CAST(count(*) AS BIGINT) AS trips
FROM fhvhv_trips
GROUP BY hvfhs_license_num
