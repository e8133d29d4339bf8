-- The price panel plus the feed's bars that it lacks, each from its latest delivery and with its published label.
WITH s AS (
  SELECT *, 'primary' AS source, 1 AS pr FROM (SELECT DISTINCT * FROM stock_prices)
  UNION ALL SELECT *, 'secondary', 2 FROM (SELECT DISTINCT * FROM secondary_prices)
  UNION ALL SELECT *, 'supplemental', 3 FROM (SELECT DISTINCT * FROM supplemental_prices)
),
h AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY pr, row_id NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST,
         adjustment_factor NULLS FIRST, expected_dividend NULLS FIRST, supervision_flag NULLS FIRST,
         target NULLS FIRST) = 1
),
f AS (
  SELECT * FROM daily_feed QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY received_at DESC,
         close DESC NULLS LAST, adjustment_factor DESC NULLS LAST, row_id) = 1
),
t AS (SELECT * FROM feed_truth QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY row_id) = 1)
SELECT row_id, date, code, open, high, low, close, volume, adjustment_factor, expected_dividend, supervision_flag, target, source FROM h
UNION ALL
SELECT f.row_id, f.date, f.code, open, high, low, close, volume, adjustment_factor, expected_dividend, supervision_flag, t.target, 'feed'
FROM f LEFT JOIN t ON t.code = f.code AND t.date = f.date
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.code = f.code AND h.date = f.date)
