-- ROC AUC (midranks for ties) and label-smoothed cross-entropy of direction_gbt on the feed days.
WITH truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
pr AS (SELECT DISTINCT * FROM predictions WHERE date IN (SELECT date FROM feed_truth)),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
j AS (
  SELECT l.model, l.date, l.p, coalesce(t.target, 0) AS y
  FROM l LEFT JOIN truth t USING (date, code)
  WHERE l.p IS NOT NULL AND NOT isnan(l.p)
),
d AS (SELECT p, CASE WHEN y > 0 THEN 1 ELSE 0 END AS y FROM j WHERE model = 'direction_gbt'),
r AS (SELECT p, y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS mid FROM d),
a AS (
  SELECT (sum(mid) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
         / nullif(count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0), 0) AS auc
  FROM r
),
q AS (SELECT least(greatest(p, 1e-7), 1 - 1e-7) AS q, y * 0.99 + 0.005 AS t FROM d)
SELECT (SELECT count(*) FROM d) AS rows, (SELECT auc FROM a)::DOUBLE AS auc,
       (SELECT avg(-(t * ln(q) + (1 - t) * ln(1 - q))) FROM q) AS logloss
