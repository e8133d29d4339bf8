-- Cosine similarity of every model's feed-day predictions and labels down the rows.
WITH truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
pr AS (SELECT DISTINCT * FROM predictions WHERE date IN (SELECT date FROM feed_truth)),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
j AS (
  SELECT l.model, l.date, l.p, coalesce(t.target, 0) AS y
  FROM l LEFT JOIN truth t USING (date, code)
  WHERE l.p IS NOT NULL AND NOT isnan(l.p)
)
SELECT model, count(*) AS rows, sum(y * p) / nullif(sqrt(sum(y * y) * sum(p * p)), 0) AS cosine
FROM j GROUP BY model
