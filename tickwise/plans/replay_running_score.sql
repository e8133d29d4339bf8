-- Running Pearson correlation of gbt_holdout's feed-day pairs after every tenth feed day and after the last.
WITH truth AS (SELECT date, code, arg_max(target, (target IS NOT NULL, row_id)) AS target FROM feed_truth GROUP BY date, code),
pr AS (SELECT DISTINCT * FROM predictions WHERE model = 'gbt_holdout' AND date IN (SELECT date FROM feed_truth)),
l AS (SELECT date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY date, code),
j AS (
  SELECT l.date, coalesce(CASE WHEN isnan(l.p) THEN NULL ELSE l.p END, 0) AS p,
         coalesce(CASE WHEN isnan(t.target) THEN NULL ELSE t.target END, 0) AS y
  FROM l LEFT JOIN truth t USING (date, code)
),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day, count(*) OVER () AS nd FROM (SELECT DISTINCT date FROM feed_truth)),
per AS (
  SELECT d.date, d.day, d.nd, count(j.p) AS n, coalesce(sum(j.p), 0) AS sp, coalesce(sum(j.y), 0) AS sy,
         coalesce(sum(j.p * j.p), 0) AS spp, coalesce(sum(j.y * j.y), 0) AS syy, coalesce(sum(j.p * j.y), 0) AS spy
  FROM days d LEFT JOIN j USING (date) GROUP BY d.date, d.day, d.nd
),
run AS (
  SELECT day, date, nd, sum(n) OVER w AS n, sum(sp) OVER w AS sp, sum(sy) OVER w AS sy,
         sum(spp) OVER w AS spp, sum(syy) OVER w AS syy, sum(spy) OVER w AS spy
  FROM per WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT day::INT AS day, date, n::BIGINT AS rows,
       CASE WHEN (n * spp - sp * sp) * (n * syy - sy * sy) > 0
            THEN (n * spy - sp * sy) / sqrt((n * spp - sp * sp) * (n * syy - sy * sy)) ELSE 0.0 END AS pearson
FROM run WHERE day % 10 = 0 OR day = nd
