-- The trip fact.
SELECT * FROM fct
