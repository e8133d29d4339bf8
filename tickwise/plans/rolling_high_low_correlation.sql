-- Correlation of high and low over the last 14 bars, 0 when either is flat.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(high) THEN 0 ELSE high END, 0) AS high, coalesce(CASE WHEN isnan(low) THEN 0 ELSE low END, 0) AS low, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
m AS (SELECT code, date, k,
             var_pop(high) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS va,
             var_pop(low) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS vb,
             avg(high) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ma,
             avg(low) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mb,
             covar_pop(high, low) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS cv
      FROM z)
SELECT code, date,
       CASE WHEN k >= 13 THEN
         CASE WHEN va <= 1e-12 * ma * ma OR vb <= 1e-12 * mb * mb THEN 0 ELSE cv / sqrt(va * vb) END
       END AS correl
FROM m
