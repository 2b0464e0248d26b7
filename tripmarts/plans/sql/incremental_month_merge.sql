-- One fact row per trip id over all landed rows (rows sharing an id are identical in the fact).
SELECT DISTINCT * FROM fct
