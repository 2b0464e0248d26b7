-- Modes, latest load, distinct loads and reported raw rows over the load history.
, records AS (SELECT DISTINCT * FROM load_runs)
SELECT list_sort(list(DISTINCT data_mode) FILTER (WHERE data_mode IS NOT NULL)) AS modes,
       max(loaded_at_utc) AS latest_loaded_at, CAST(count(*) AS BIGINT) AS loads,
       CAST(coalesce(sum(coalesce(raw_row_count, 0)), 0) AS BIGINT) AS total_raw_rows
FROM records
