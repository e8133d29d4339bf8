-- Fold-weighted blend (0.1, 0.1, 0.8) of the three network fold models over the weights used.
WITH w(model, weight) AS (VALUES ('net_fold_00', 0.1::DOUBLE), ('net_fold_01', 0.1::DOUBLE), ('net_fold_02', 0.8::DOUBLE)),
pr AS (SELECT DISTINCT * FROM predictions WHERE model IN ('net_fold_00', 'net_fold_01', 'net_fold_02')),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
j AS (SELECT l.date, l.code, w.weight, CASE WHEN isnan(l.p) THEN NULL ELSE l.p END AS p FROM l JOIN w USING (model))
SELECT date, code,
       sum(weight * p) FILTER (WHERE p IS NOT NULL) / nullif(sum(weight) FILTER (WHERE p IS NOT NULL), 0) AS blend,
       count(p)::INT AS models
FROM j GROUP BY date, code
