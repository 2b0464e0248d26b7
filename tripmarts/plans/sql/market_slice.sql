-- The market mart with no filter.
SELECT * FROM mart_market
