-- Fractional change of close over 10 bars.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
l AS (SELECT code, date, close, lag(close, 10) OVER (PARTITION BY code ORDER BY date) AS p FROM z)
SELECT code, date, CASE WHEN p = 0 THEN 0 ELSE (close - p) / p END AS rocp FROM l
