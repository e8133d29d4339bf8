-- Volume over its trailing mean of up to 15 bars.
WITH p AS (SELECT DISTINCT * FROM stock_prices)
SELECT code, date,
       volume / nullif(avg(volume) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW), 0) AS ratio
FROM p
