-- Four blocks over the second half of the rows by (date, code) position: train [p - b, p], test [p + 1, p + b).
WITH p AS (SELECT DISTINCT code, date FROM stock_prices),
pos AS (SELECT row_number() OVER (ORDER BY date, code) - 1 AS position, date, code FROM p),
n AS (SELECT count(*) AS n, count(*) // 2 AS h, (count(*) - count(*) // 2) // 5 AS b FROM p),
f AS (SELECT unnest(range(0, 4)) AS fold),
pp AS (SELECT fold, h + ((n - h) * fold) // 4 AS p, b, n FROM f, n),
spans AS (
  SELECT fold, 'train' AS role, greatest(p - b, 0) AS lo, p + 1 AS hi FROM pp
  UNION ALL SELECT fold, 'test', p + 1, least(p + b, n) FROM pp
)
SELECT s.fold::INT AS fold, s.role, pos.position, pos.date, pos.code
FROM pos JOIN spans s ON pos.position >= s.lo AND pos.position < s.hi
