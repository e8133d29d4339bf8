-- One bar per (code, date) from the three price files; the primary file wins, then secondary.
WITH s AS (
  SELECT *, 'primary' AS source, 1 AS pr FROM (SELECT DISTINCT * FROM stock_prices)
  UNION ALL SELECT *, 'secondary', 2 FROM (SELECT DISTINCT * FROM secondary_prices)
  UNION ALL SELECT *, 'supplemental', 3 FROM (SELECT DISTINCT * FROM supplemental_prices)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY pr, row_id NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST,
         adjustment_factor NULLS FIRST, expected_dividend NULLS FIRST, supervision_flag NULLS FIRST,
         target NULLS FIRST) AS rn
  FROM s
)
SELECT row_id, date, code, open, high, low, close, volume, adjustment_factor, expected_dividend, supervision_flag, target, source FROM r WHERE rn = 1
