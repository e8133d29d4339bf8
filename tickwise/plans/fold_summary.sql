-- Date span, rows and mean label of each fold and role of the purged split.
WITH p AS (SELECT DISTINCT code, date, target FROM stock_prices),
cal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS g FROM (SELECT DISTINCT date FROM p)),
g AS (SELECT max(g) AS g FROM cal),
f AS (SELECT unnest(range(0, 3)) AS fold),
t AS (SELECT fold, g - (3 - fold) * least(g // 4, 180) AS t, least(g // 4, 180) AS s FROM f, g),
spans AS (
  SELECT fold, 'train' AS role, greatest(0, t - 14 - 485) AS lo, t - 14 AS hi FROM t
  UNION ALL SELECT fold, 'test', t, t + s FROM t
),
a AS (
  SELECT s.fold::INT AS fold, s.role, p.*,
         row_number() OVER (PARTITION BY s.fold, s.role ORDER BY p.date, p.code) - 1 AS k
  FROM p JOIN cal USING (date) JOIN spans s ON cal.i >= s.lo AND cal.i < s.hi
),
folds AS (SELECT * FROM a WHERE role = 'train' OR k >= 14)
SELECT fold, role, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       avg(CASE WHEN isnan(target) THEN NULL ELSE target END) AS mean_target
FROM folds GROUP BY fold, role
