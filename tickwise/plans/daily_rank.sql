-- Unique daily rank of gbt_holdout's latest score per security, 0 for the highest, null last, ties by code.
WITH pr AS (SELECT DISTINCT * FROM predictions WHERE model = 'gbt_holdout'),
l AS (SELECT date, code, arg_max(prediction, (scored_at, prediction)) AS p FROM pr GROUP BY date, code),
s AS (SELECT date, code, CASE WHEN isnan(p) THEN NULL ELSE p END AS score FROM l)
SELECT date, code, score,
       (row_number() OVER (PARTITION BY date ORDER BY score DESC NULLS LAST, code) - 1)::INT AS rank
FROM s
