-- Per feed day, one minus the Pearson correlation of gbt_holdout's predictions with the labels.
WITH truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
pr AS (SELECT DISTINCT * FROM predictions WHERE date IN (SELECT date FROM feed_truth)),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
j AS (
  SELECT l.model, l.date, l.p, coalesce(t.target, 0) AS y
  FROM l LEFT JOIN truth t USING (date, code)
  WHERE l.p IS NOT NULL AND NOT isnan(l.p)
)
SELECT date, count(*) AS rows,
       1 - CASE WHEN count(*) < 2 OR stddev_pop(p) = 0 OR stddev_pop(y) = 0 THEN 0.0 ELSE coalesce(corr(p, y), 0.0) END AS loss
FROM j WHERE model = 'gbt_holdout' GROUP BY date
