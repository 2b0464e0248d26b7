-- Conformed trips of both feeds.
SELECT * FROM conformed
