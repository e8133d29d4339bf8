-- Pearson correlations among target, close and volume over pairwise-complete rows.
WITH p AS (SELECT target, close, volume::DOUBLE AS volume FROM (SELECT DISTINCT * FROM stock_prices)),
l AS (
  SELECT 'target' AS a, 'target' AS b, target AS x, target AS y FROM p
  UNION ALL SELECT 'target', 'close', target, close FROM p
  UNION ALL SELECT 'target', 'volume', target, volume FROM p
  UNION ALL SELECT 'close', 'target', close, target FROM p
  UNION ALL SELECT 'close', 'close', close, close FROM p
  UNION ALL SELECT 'close', 'volume', close, volume FROM p
  UNION ALL SELECT 'volume', 'target', volume, target FROM p
  UNION ALL SELECT 'volume', 'close', volume, close FROM p
  UNION ALL SELECT 'volume', 'volume', volume, volume FROM p
)
SELECT a, b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2 THEN NULL
            ELSE covar_pop(x, y) / nullif(stddev_pop(x) FILTER (WHERE y IS NOT NULL)
                                         * stddev_pop(y) FILTER (WHERE x IS NOT NULL), 0) END AS corr
FROM l GROUP BY a, b
