-- Close 1, 4 and 7 rows later in the security's series.
WITH p AS (SELECT DISTINCT * FROM stock_prices)
SELECT code, date, lead(close, 1) OVER (PARTITION BY code ORDER BY date) AS close_lead_1, lead(close, 4) OVER (PARTITION BY code ORDER BY date) AS close_lead_4,
       lead(close, 7) OVER (PARTITION BY code ORDER BY date) AS close_lead_7
FROM p
