-- Five expanding folds: s = G // 6, t = G - (5 - f) s; train [0, t), test [t, t + s).
WITH p AS (SELECT DISTINCT code, date FROM stock_prices),
cal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS g FROM (SELECT DISTINCT date FROM p)),
g AS (SELECT max(g) AS g FROM cal),
f AS (SELECT unnest(range(0, 5)) AS fold),
spans AS (
  SELECT fold, 'train' AS role, 0 AS lo, g - (5 - fold) * (g // 6) AS hi FROM f, g
  UNION ALL SELECT fold, 'test', g - (5 - fold) * (g // 6), g - (5 - fold) * (g // 6) + g // 6 FROM f, g
)
SELECT s.fold::INT AS fold, s.role, p.date, p.code
FROM p JOIN cal USING (date) JOIN spans s ON cal.i >= s.lo AND cal.i < s.hi
