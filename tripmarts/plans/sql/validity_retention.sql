-- Raw, kept and rejected rows per feed.
, counts AS (
    SELECT 'yellow' AS feed, (SELECT count(*) FROM yellow_trips) AS raw_rows, (SELECT count(*) FROM staged_taxi) AS valid_rows
    UNION ALL
    SELECT 'fhvhv', (SELECT count(*) FROM fhvhv_trips), (SELECT count(*) FROM staged_app)
)
SELECT feed, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(valid_rows AS BIGINT) AS valid_rows,
       CAST(raw_rows - valid_rows AS BIGINT) AS rejected_rows, valid_rows / CAST(raw_rows AS DOUBLE) AS retention
FROM counts
