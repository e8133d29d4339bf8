-- Candle body relative to the mid of open and close.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(open) THEN 0 ELSE open END, 0) AS open, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close FROM p)
SELECT code, date, (close - open) / nullif((close + open) / 2, 0) AS body FROM z
