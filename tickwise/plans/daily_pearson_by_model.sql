-- Per model: days scored, mean, sample sd and ratio of the daily cross-sectional Pearson r on labelled bars.
WITH pr AS (SELECT DISTINCT * FROM predictions),
l AS (SELECT model, date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY model, date, code),
lab AS (SELECT date, code, target FROM (SELECT DISTINCT * FROM stock_prices)),
j AS (
  SELECT model, date, p, target AS y FROM l JOIN lab USING (date, code)
  WHERE p IS NOT NULL AND NOT isnan(p) AND target IS NOT NULL AND NOT isnan(target)
),
d AS (
  SELECT model, date,
         CASE WHEN stddev_pop(p) = 0 OR stddev_pop(y) = 0 THEN 0.0 ELSE coalesce(corr(p, y), 0.0) END AS r
  FROM j GROUP BY model, date HAVING count(*) >= 2
)
SELECT model, count(*) AS days, avg(r) AS mean_r, stddev_samp(r) AS sd_r, avg(r) / nullif(stddev_samp(r), 0) AS ratio
FROM d GROUP BY model
