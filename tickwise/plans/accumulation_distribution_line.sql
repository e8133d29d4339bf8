-- Running accumulation/distribution line of the secondary file.
WITH p AS (SELECT DISTINCT * FROM secondary_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(high) THEN 0 ELSE high END, 0) AS high, coalesce(CASE WHEN isnan(low) THEN 0 ELSE low END, 0) AS low, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, volume FROM p)
SELECT code, date,
       sum(CASE WHEN high > low THEN ((close - low) - (high - close)) / (high - low) * volume ELSE 0 END)
         OVER (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ad
FROM z
