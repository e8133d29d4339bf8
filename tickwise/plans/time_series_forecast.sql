-- Least-squares line through the last 14 closes, one bar ahead.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p)
SELECT code, date,
       CASE WHEN k >= 13 THEN
         regr_intercept(close, k) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
         + regr_slope(close, k) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) * (k + 1)
       END AS tsf
FROM z
