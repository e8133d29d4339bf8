-- Bars of the last 180 trading days.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
d AS (SELECT DISTINCT date FROM p ORDER BY date DESC LIMIT 180)
SELECT date, code, close, target FROM p WHERE date IN (SELECT date FROM d)
