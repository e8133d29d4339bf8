-- Fast minus slow mean of close as a percentage of the slow mean, 12 and 26 bars.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
m AS (SELECT code, date, k,
             avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS f,
             avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS s
      FROM z)
SELECT code, date, CASE WHEN k >= 25 THEN (CASE WHEN s = 0 THEN 0 ELSE 100 * (f - s) / s END) END AS ppo FROM m
