-- Mean label of each feed day's best and worst tenth by blended score, their difference, and its running Sharpe ratio.
WITH l AS (
  SELECT model, date, code, CASE WHEN NOT isnan(prediction) THEN prediction END AS p FROM predictions
  QUALIFY row_number() OVER (PARTITION BY model, date, code ORDER BY scored_at DESC,
          CASE WHEN NOT isnan(prediction) THEN prediction END DESC NULLS LAST) = 1
),
s AS (
  SELECT date, code, sum(weight * p) / nullif(sum(weight), 0) AS score
  FROM l JOIN blend_weights USING (model) WHERE p IS NOT NULL AND NOT isnan(weight) AND date IN (SELECT date FROM feed_truth)
  GROUP BY date, code
),
r AS (
  SELECT s.date, row_number() OVER (PARTITION BY s.date ORDER BY score DESC, s.code) AS place,
         count(*) OVER (PARTITION BY s.date) AS n, coalesce(CASE WHEN NOT isnan(t.target) THEN t.target END, 0) AS gain
  FROM s LEFT JOIN (SELECT date, code, max(target) AS target FROM feed_truth GROUP BY ALL) t ON t.date = s.date AND t.code = s.code
  WHERE score IS NOT NULL
),
d AS (
  SELECT date, any_value(n) AS securities, avg(gain) FILTER (WHERE place <= greatest(1, n // 10)) AS long_return,
         avg(gain) FILTER (WHERE place > n - greatest(1, n // 10)) AS short_return
  FROM r GROUP BY date
)
SELECT date, securities, long_return, short_return, long_return - short_return AS spread,
       coalesce(avg(long_return - short_return) OVER w / nullif(stddev_pop(long_return - short_return) OVER w, 0), 0) AS sharpe
FROM d WINDOW w AS (ORDER BY date ROWS UNBOUNDED PRECEDING)
