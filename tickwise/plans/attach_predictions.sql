-- Every bar with the latest stored gbt_holdout prediction, or nulls.
WITH p AS (SELECT DISTINCT code, date, close, target FROM (SELECT DISTINCT * FROM stock_prices)),
latest AS (
  SELECT date, code, arg_max(prediction, (scored_at, prediction)) AS prediction, max(scored_at) AS scored_at
  FROM (SELECT DISTINCT * FROM predictions WHERE model = 'gbt_holdout') GROUP BY date, code
)
SELECT p.code, p.date, p.close, p.target, l.prediction, l.scored_at
FROM p LEFT JOIN latest l ON p.code = l.code AND p.date = l.date
