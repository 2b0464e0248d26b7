-- Per service: latest landed month, latest landing, files landed, months behind 2026-03.
SELECT service_type, max(data_month) AS last_data_month, max(landed_at) AS last_landed_at,
       CAST(count(*) AS BIGINT) AS files_landed,
       CAST(2026 * 12 + 3 - (year(max(data_month)) * 12 + month(max(data_month))) AS INTEGER) AS months_behind
FROM landed_files GROUP BY service_type
