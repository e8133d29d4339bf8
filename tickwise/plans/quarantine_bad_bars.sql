-- Delivered bars that contradict themselves, with the reasons in alphabetical order.
WITH s AS (
  SELECT 'primary' AS source, row_id, date, code, open, high, low, close, volume, adjustment_factor FROM (SELECT DISTINCT * FROM stock_prices)
  UNION ALL SELECT 'secondary', row_id, date, code, open, high, low, close, volume, adjustment_factor FROM (SELECT DISTINCT * FROM secondary_prices)
  UNION ALL SELECT 'supplemental', row_id, date, code, open, high, low, close, volume, adjustment_factor FROM (SELECT DISTINCT * FROM supplemental_prices)
  UNION ALL SELECT 'feed', row_id, date, code, open, high, low, close, volume, adjustment_factor FROM (SELECT DISTINCT * FROM daily_feed)
),
r AS (
  SELECT *, list_filter([
      CASE WHEN NOT (isfinite(adjustment_factor) AND adjustment_factor > 0) THEN 'factor' END,
      CASE WHEN len(list_filter([open, high, low, close], lambda x: x IS NULL)) BETWEEN 1 AND 3 THEN 'partial' END,
      CASE WHEN len(list_filter([open, high, low, close], lambda x: NOT (isfinite(x) AND x > 0))) > 0 THEN 'price' END,
      CASE WHEN isfinite(high) AND high < list_max(list_filter([open, low, close], lambda x: isfinite(x)))
             OR isfinite(low) AND low > list_min(list_filter([open, high, close], lambda x: isfinite(x))) THEN 'range' END,
      CASE WHEN volume < 0 OR volume > 0 AND coalesce(open, high, low, close) IS NULL THEN 'volume' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM s
)
SELECT source, row_id, date, code, open, high, low, close, volume, adjustment_factor, reasons FROM r WHERE len(reasons) > 0
