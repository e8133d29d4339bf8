-- Share of up-moves in the absolute close changes of the last 14 bars.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
d AS (SELECT code, date, k, close - lag(close) OVER (PARTITION BY code ORDER BY date) AS d FROM z)
SELECT code, date,
       CASE WHEN k >= 14 THEN
         sum(CASE WHEN d > 0 THEN d ELSE 0 END) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
         / nullif(sum(abs(d)) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0)
       END AS rsi
FROM d
