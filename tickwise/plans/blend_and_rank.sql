-- Weighted blend of every weighted model's latest prediction per (date, code), ranked within each day.
WITH pr AS (SELECT DISTINCT * FROM predictions),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
w AS (SELECT model, weight FROM blend_weights WHERE weight IS NOT NULL AND NOT isnan(weight)),
j AS (SELECT l.date, l.code, w.weight, CASE WHEN isnan(l.p) THEN NULL ELSE l.p END AS p FROM l JOIN w USING (model)),
s AS (
  SELECT date, code,
         sum(weight * p) FILTER (WHERE p IS NOT NULL) / nullif(sum(weight) FILTER (WHERE p IS NOT NULL), 0) AS score
  FROM j GROUP BY date, code
)
SELECT date, code, score,
       (row_number() OVER (PARTITION BY date ORDER BY score DESC NULLS LAST, code) - 1)::INT AS rank
FROM s
