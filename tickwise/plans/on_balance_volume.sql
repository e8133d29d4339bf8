-- Running volume signed by the direction of each close change.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, volume FROM p),
l AS (SELECT code, date, close, volume, lag(close) OVER (PARTITION BY code ORDER BY date) AS prev FROM z)
SELECT code, date,
       (sum(CASE WHEN prev IS NULL THEN volume WHEN close > prev THEN volume
                 WHEN close < prev THEN -volume ELSE 0 END)
          OVER (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS obv
FROM l
