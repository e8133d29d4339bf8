-- Pearson correlation over all gbt_holdout feed-day pairs, gaps as 0, 0 when undefined.
WITH truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
pr AS (SELECT DISTINCT * FROM predictions WHERE model = 'gbt_holdout' AND date IN (SELECT date FROM feed_truth)),
l AS (SELECT date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY date, code),
j AS (
  SELECT l.date, coalesce(CASE WHEN isnan(l.p) THEN NULL ELSE l.p END, 0) AS p,
         coalesce(CASE WHEN isnan(t.target) THEN NULL ELSE t.target END, 0) AS y
  FROM l LEFT JOIN truth t USING (date, code)
)
SELECT count(*) AS rows,
       CASE WHEN count(*) < 2 OR stddev_pop(p) = 0 OR stddev_pop(y) = 0 THEN 0.0 ELSE coalesce(corr(p, y), 0.0) END AS pearson
FROM j
