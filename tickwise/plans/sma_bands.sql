-- Multiples of the full-window 350-bar mean of close.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
s AS (SELECT code, date,
             CASE WHEN k >= 349 THEN avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 349 PRECEDING AND CURRENT ROW) END AS s
      FROM z)
SELECT code, date, s AS band_1, 1.6 * s AS band_1_6, 2 * s AS band_2, 3 * s AS band_3 FROM s
