-- Close 1, 4 and 7 rows earlier in the security's series.
WITH p AS (SELECT DISTINCT * FROM stock_prices)
SELECT code, date, lag(close, 1) OVER (PARTITION BY code ORDER BY date) AS close_lag_1, lag(close, 4) OVER (PARTITION BY code ORDER BY date) AS close_lag_4,
       lag(close, 7) OVER (PARTITION BY code ORDER BY date) AS close_lag_7
FROM p
