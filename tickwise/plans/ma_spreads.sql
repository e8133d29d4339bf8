-- Spreads between close and its 5- and 25-bar trailing means.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
m AS (SELECT code, date, close,
             avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS f,
             avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS s
      FROM z)
SELECT code, date, f - s AS fast_minus_slow, close - f AS close_minus_fast, close - s AS close_minus_slow FROM m
