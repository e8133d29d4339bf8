-- Per feed day, Pearson correlation of the weighted blend score with the published label (0 if none).
WITH pr AS (SELECT DISTINCT * FROM predictions),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
w AS (SELECT model, weight FROM blend_weights WHERE weight IS NOT NULL AND NOT isnan(weight)),
j AS (SELECT l.date, l.code, w.weight, CASE WHEN isnan(l.p) THEN NULL ELSE l.p END AS p FROM l JOIN w USING (model)),
s AS (
  SELECT date, code,
         sum(weight * p) FILTER (WHERE p IS NOT NULL) / nullif(sum(weight) FILTER (WHERE p IS NOT NULL), 0) AS score
  FROM j GROUP BY date, code
),
truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
k AS (
  SELECT s.date, s.score, coalesce(CASE WHEN isnan(t.target) THEN NULL ELSE t.target END, 0) AS y
  FROM s LEFT JOIN truth t USING (date, code)
  WHERE s.score IS NOT NULL AND s.date IN (SELECT date FROM feed_truth)
)
SELECT date, count(*) AS rows,
       CASE WHEN count(*) < 2 OR stddev_pop(score) = 0 OR stddev_pop(y) = 0 THEN 0.0
            ELSE coalesce(corr(score, y), 0.0) END AS pearson
FROM k GROUP BY date
