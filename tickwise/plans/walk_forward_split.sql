-- Walk-forward folds: train [c-300, c), test [c+1, min(c+201, G)) for c = 300, 500, ... below E; holdout after E.
WITH p AS (SELECT DISTINCT code, date FROM stock_prices),
cal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS g FROM (SELECT DISTINCT date FROM p)),
g AS (SELECT max(g) AS g FROM cal),
e AS (SELECT g, (g * 80) // 100 AS e FROM g),
c AS (SELECT (row_number() OVER (ORDER BY c) - 1) AS fold, c FROM (SELECT unnest(generate_series(300, (SELECT e FROM e) - 1, 200)) AS c)),
spans AS (
  SELECT fold, 'train' AS role, c - 300 AS lo, c AS hi FROM c
  UNION ALL SELECT fold, 'test', c + 1, least(c + 201, (SELECT g FROM e)) FROM c
  UNION ALL SELECT -1, 'holdout', (SELECT e FROM e) + 1, (SELECT g FROM e)
)
SELECT s.fold::INT AS fold, s.role, p.date, p.code
FROM p JOIN cal USING (date) JOIN spans s ON cal.i >= s.lo AND cal.i < s.hi
