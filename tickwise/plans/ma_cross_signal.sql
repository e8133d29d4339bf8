-- +1 / -1 where the 5-bar mean crosses the 25-bar mean.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
m AS (SELECT code, date,
             round(avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
                 - avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 24 PRECEDING AND CURRENT ROW), 9) AS s
      FROM z),
l AS (SELECT code, date, s, lag(s) OVER (PARTITION BY code ORDER BY date) AS prev FROM m)
SELECT code, date,
       (CASE WHEN prev < 0 AND s > 0 THEN 1 WHEN prev > 0 AND s < 0 THEN -1 ELSE 0 END)::INT AS signal
FROM l
