-- Unweighted mean of the walk-forward models' latest non-missing predictions per (date, code).
WITH pr AS (
  SELECT DISTINCT * FROM predictions
  WHERE model IN ('gbt_walk_forward_00', 'gbt_walk_forward_01', 'gbt_walk_forward_02',
                  'gbt_walk_forward_03', 'gbt_walk_forward_04', 'gbt_walk_forward_05',
                  'gbt_walk_forward_06', 'gbt_walk_forward_07', 'gbt_walk_forward_08')
),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
n AS (SELECT date, code, CASE WHEN isnan(p) THEN NULL ELSE p END AS p FROM l)
SELECT date, code, avg(p) AS mean, count(p)::INT AS models FROM n GROUP BY date, code
