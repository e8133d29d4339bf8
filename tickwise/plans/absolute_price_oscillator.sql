-- Fast minus slow full-window mean of close, 12 and 26 bars.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p)
SELECT code, date,
       CASE WHEN k >= 25 THEN avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
                            - avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) END AS apo
FROM z
