-- Pearson correlation of labels for every pair of codes a < b over the dates both have a label.
WITH p AS (SELECT DISTINCT code, date, target FROM stock_prices WHERE target IS NOT NULL AND NOT isnan(target))
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_pop(a.target) = 0 OR stddev_pop(b.target) = 0 THEN NULL
            ELSE greatest(least(corr(a.target, b.target), 1.0), -1.0) END AS corr
FROM p a JOIN p b ON a.date = b.date AND a.code < b.code
GROUP BY a.code, b.code
