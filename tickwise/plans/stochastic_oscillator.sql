-- Stochastic K over 14 bars with 3-bar fast and slow D lines.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (SELECT code, date, coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k FROM p),
kk AS (SELECT code, date,
              CASE WHEN k >= 13 THEN
                (close - min(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
                / nullif(max(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                       - min(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0)
              END AS k_line
       FROM z),
f AS (SELECT code, date, k_line,
             CASE WHEN count(k_line) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                  THEN avg(k_line) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS d_fast
      FROM kk)
SELECT code, date, k_line, d_fast,
       CASE WHEN count(d_fast) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(d_fast) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS d_slow
FROM f
