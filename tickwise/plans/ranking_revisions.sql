-- Each feed day's ranking from what had been received by its end, against the final one.
WITH p AS (
  SELECT code, date, close, adjustment_factor AS f FROM supplemental_prices
  QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY close NULLS FIRST, adjustment_factor NULLS FIRST) = 1
),
v AS (
  SELECT DISTINCT date AS day, 'evening' AS version, (date + INTERVAL 1 DAY)::TIMESTAMP AS until FROM daily_feed
  UNION ALL SELECT DISTINCT date, 'final', TIMESTAMP '9999-01-01' FROM daily_feed
),
k AS (
  SELECT v.day, v.version, f.code, f.date, f.close, f.adjustment_factor AS f, 2 AS pr, f.received_at
  FROM v JOIN daily_feed f ON f.date <= v.day AND f.received_at::TIMESTAMP < v.until
),
c AS (SELECT DISTINCT day, version, code FROM k WHERE date = day),
a AS (
  SELECT * FROM (
    SELECT day, version, code, date, close, f, pr, received_at FROM k JOIN c USING (day, version, code)
    UNION ALL SELECT c.day, c.version, c.code, p.date, p.close, p.f, 1, NULL FROM c JOIN p ON p.code = c.code AND p.date <= c.day
  ) QUALIFY row_number() OVER (PARTITION BY day, version, code, date ORDER BY pr, received_at DESC, close DESC NULLS LAST, f DESC NULLS LAST) = 1
),
x AS (
  SELECT day, version, code, date,
         coalesce(close, 0) / coalesce(product(coalesce(f, 1)) OVER (PARTITION BY day, version, code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS close
  FROM a
),
s AS (
  SELECT day, version, code, date, coalesce(close / nullif(avg(close) OVER (PARTITION BY day, version, code ORDER BY date ROWS 24 PRECEDING), 0) - 1, 0) AS score FROM x
),
r AS (
  SELECT day, version, code, row_number() OVER (PARTITION BY day, version ORDER BY round(score, 9) DESC, code) - 1 AS rank FROM s WHERE date = day
),
b AS (
  SELECT f.day AS date, f.rank, e.rank AS was, count(*) OVER (PARTITION BY f.day) AS n
  FROM (FROM r WHERE version = 'final') f LEFT JOIN (FROM r WHERE version = 'evening') e ON e.day = f.day AND e.code = f.code
)
SELECT date, count(was) AS known, count(*) AS final, coalesce(avg(abs(rank - was)), 0) AS rank_shift,
       count(*) FILTER (WHERE rank < greatest(1, n // 10) AND was < greatest(1, n // 10)) AS top_kept
FROM b GROUP BY date
