-- Pearson correlation per (model, fold) of latest predictions with labels from feed_truth, supplemental, primary.
WITH pr AS (SELECT DISTINCT * FROM predictions),
l AS (SELECT model, fold, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, fold, date, code),
src AS (
  SELECT date, code, target, 1 AS pri FROM feed_truth
  UNION ALL SELECT date, code, target, 2 FROM (SELECT DISTINCT * FROM supplemental_prices)
  UNION ALL SELECT date, code, target, 3 FROM (SELECT DISTINCT * FROM stock_prices)
),
lab AS (SELECT date, code, arg_min(target, pri) AS target FROM src WHERE target IS NOT NULL AND NOT isnan(target) GROUP BY date, code),
j AS (
  SELECT model, fold, coalesce(CASE WHEN isnan(p) THEN NULL ELSE p END, 0) AS p, coalesce(lab.target, 0) AS y
  FROM l LEFT JOIN lab USING (date, code)
)
SELECT model, fold, count(*) AS rows,
       CASE WHEN stddev_pop(p) = 0 OR stddev_pop(y) = 0 THEN 0.0 ELSE coalesce(corr(p, y), 0.0) END AS pearson
FROM j GROUP BY model, fold
