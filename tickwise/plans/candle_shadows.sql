-- Upper and lower candle shadows, absolute and relative to close.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(open) THEN 0 ELSE open END, 0) AS open, coalesce(CASE WHEN isnan(high) THEN 0 ELSE high END, 0) AS high, coalesce(CASE WHEN isnan(low) THEN 0 ELSE low END, 0) AS low, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close FROM p),
s AS (SELECT code, date, close, high - greatest(close, open) AS upper, least(close, open) - low AS lower FROM z)
SELECT code, date, upper, lower, upper / nullif(close, 0) AS upper_rel, lower / nullif(close, 0) AS lower_rel FROM s
