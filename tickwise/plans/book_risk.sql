-- Volatility and share of variance of the newest 50 best-ranked securities, held in equal parts.
WITH l AS (
  SELECT model, date, code, CASE WHEN NOT isnan(prediction) THEN prediction END AS p FROM predictions
  QUALIFY row_number() OVER (PARTITION BY model, date, code ORDER BY scored_at DESC,
          CASE WHEN NOT isnan(prediction) THEN prediction END DESC NULLS LAST) = 1
),
s AS (
  SELECT date, code, sum(weight * p) / nullif(sum(weight), 0) AS score
  FROM l JOIN blend_weights USING (model) WHERE p IS NOT NULL AND NOT isnan(weight) GROUP BY date, code
),
b AS (
  SELECT code, (row_number() OVER (ORDER BY score DESC, code) - 1)::INT AS rank
  FROM s WHERE score IS NOT NULL AND date = (SELECT max(date) FROM s WHERE score IS NOT NULL)
  QUALIFY rank < 50
),
h AS (
  SELECT code, date, CASE WHEN NOT isnan(target) THEN target END AS r FROM (
    SELECT *, 1 AS pr FROM stock_prices UNION ALL SELECT *, 2 FROM supplemental_prices
  ) QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY pr, row_id NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
            low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST, adjustment_factor NULLS FIRST, expected_dividend NULLS FIRST,
            supervision_flag NULLS FIRST, target NULLS FIRST) = 1
),
g AS (SELECT code, rank, date, r FROM h JOIN b USING (code) WHERE r IS NOT NULL QUALIFY count(*) OVER (PARTITION BY code) >= 250),
m AS (SELECT count(DISTINCT code) AS m FROM g),
d AS (SELECT date, avg(r) AS book FROM g GROUP BY date HAVING count(*) = (SELECT m FROM m))
SELECT k.code, k.rank, count(d.date) AS days, stddev_pop(r) FILTER (WHERE d.date IS NOT NULL) AS volatility,
       covar_pop(r, book) / nullif(stddev_pop(book) * stddev_pop(r) FILTER (WHERE d.date IS NOT NULL), 0) AS correlation,
       covar_pop(r, book) / nullif((SELECT m FROM m) * var_pop(book), 0) AS risk_share
FROM g AS k LEFT JOIN d ON d.date = k.date GROUP BY k.code, k.rank
