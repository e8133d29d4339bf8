-- Daily rank of securities by the gap between split-adjusted close and its 25-bar mean.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
z AS (
  SELECT code, date,
         coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close,
         coalesce(adjustment_factor, 1) AS f
  FROM p
),
a AS (
  SELECT code, date,
         close / coalesce(product(f) OVER (PARTITION BY code ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS close
  FROM z
),
s AS (
  SELECT code, date,
         coalesce(close / nullif(avg(close) OVER (PARTITION BY code ORDER BY date
                 ROWS BETWEEN 24 PRECEDING AND CURRENT ROW), 0) - 1, 0) AS score
  FROM a
)
SELECT date, code, score,
       (row_number() OVER (PARTITION BY date ORDER BY round(score, 9) DESC NULLS LAST, code) - 1)::INT AS rank
FROM s
