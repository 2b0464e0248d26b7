-- Counts of conformed trips and fact rows when they differ.
SELECT c.n AS conformed_rows, f.n AS fact_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM conformed) c, (SELECT CAST(count(*) AS BIGINT) AS n FROM fct) f
WHERE c.n <> f.n
