-- The latest load record with all raw trip rows.
SELECT data_mode AS source_mode, loaded_at_utc AS loaded_at, source_file_count,
       CAST((SELECT count(*) FROM yellow_trips) + (SELECT count(*) FROM fhvhv_trips) AS BIGINT) AS row_count
FROM load_runs WHERE loaded_at_utc IS NOT NULL
ORDER BY loaded_at_utc DESC, load_id DESC LIMIT 1
