-- gbt_holdout predictions on feed dates with their published label, 0 if none.
WITH truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
pr AS (SELECT DISTINCT * FROM predictions WHERE model = 'gbt_holdout' AND date IN (SELECT date FROM feed_truth)),
latest AS (SELECT date, code, arg_max(prediction, (scored_at, prediction)) AS prediction FROM pr GROUP BY date, code)
SELECT l.date, l.code, l.prediction, coalesce(t.target, 0) AS target
FROM latest l LEFT JOIN truth t ON l.date = t.date AND l.code = t.code
