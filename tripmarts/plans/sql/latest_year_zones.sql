-- Zone-year rows of the latest year overall.
SELECT * FROM zone_year WHERE pickup_year = (SELECT max(pickup_year) FROM zone_year)
