-- Rankings of the feed days by a blend of fixed formulas over core features, history and feed in one series.
WITH h AS (
  SELECT * FROM (
    SELECT *, 1 AS pr FROM (SELECT DISTINCT * FROM stock_prices) UNION ALL SELECT *, 2 FROM (SELECT DISTINCT * FROM supplemental_prices)
  ) QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY pr, row_id NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
            low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST, adjustment_factor NULLS FIRST) = 1
),
l AS (SELECT * FROM daily_feed QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY received_at DESC, close DESC NULLS LAST) = 1),
p AS (
  SELECT code, date, open, high, low, close, volume, expected_dividend, adjustment_factor, target FROM h
  UNION ALL SELECT code, date, open, high, low, close, volume, expected_dividend, adjustment_factor, NULL FROM l
),
z AS (
  SELECT code, date,
         coalesce(CASE WHEN isnan(open) THEN NULL ELSE open END, 0) AS open,
         coalesce(CASE WHEN isnan(high) THEN NULL ELSE high END, 0) AS high,
         coalesce(CASE WHEN isnan(low) THEN NULL ELSE low END, 0) AS low,
         coalesce(CASE WHEN isnan(close) THEN NULL ELSE close END, 0) AS close,
         volume, expected_dividend, coalesce(adjustment_factor, 1) AS f, target
  FROM p
),
a AS (
  SELECT code, date, volume, expected_dividend, target,
         coalesce(product(f) OVER w_before, 1) AS adj, open, high, low, close
  FROM z WINDOW w_before AS (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
b AS (
  SELECT code, date, volume, expected_dividend, target,
         open / adj AS open, high / adj AS high, low / adj AS low, close / adj AS close FROM a
),
c AS (
  SELECT *,
    volume / nullif(avg(volume) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW), 0) AS volume_ratio,
    (high - greatest(close, open)) / nullif(close, 0) AS upper_rel,
    (least(close, open) - low) / nullif(close, 0) AS lower_rel,
    avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS ma_60,
    avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
    avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS ma_25,
    stddev_samp(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS sd_25,
    (close - open) / nullif((close + open) / 2, 0) AS body,
    close - lag(close) OVER (PARTITION BY code ORDER BY date) AS d,
    row_number() OVER (PARTITION BY code ORDER BY date) - 1 AS k
  FROM b
),
e AS (
  SELECT *, ma_5 - ma_25 AS ma_cross,
    sum(greatest(d, 0)) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gains,
    sum(abs(d)) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS moves
  FROM c
),
g AS (
  SELECT *,
    lag(ma_cross, 1) OVER (PARTITION BY code ORDER BY date) AS ma_cross_lag_1,
    lag(ma_cross, 2) OVER (PARTITION BY code ORDER BY date) AS ma_cross_lag_2
  FROM e
)
SELECT f.date, f.code, score, (row_number() OVER (PARTITION BY f.date ORDER BY round(score, 9) DESC NULLS LAST, f.code) - 1)::INT AS rank
FROM (
  SELECT code, date, sum(weight * CASE family
      WHEN 'boosted' THEN -div_ma WHEN 'forest' THEN -body WHEN 'latent' THEN 0.05 - 0.1 * rsi
      WHEN 'network' THEN -0.01 * volume_ratio WHEN 'linear' THEN lower_rel WHEN 'classifier' THEN 0.5 - div_ma END) / nullif(sum(weight), 0) AS score
  FROM (
    SELECT code, date, coalesce(volume_ratio, 0) AS volume_ratio, coalesce(lower_rel, 0) AS lower_rel, coalesce(body, 0) AS body,
           coalesce(close / nullif(ma_25, 0) - 1, 0) AS div_ma, coalesce(CASE WHEN k >= 14 THEN gains / nullif(moves, 0) END, 0) AS rsi
    FROM g
  ) CROSS JOIN blend_weights
  WHERE weight IS NOT NULL AND family IN ('boosted', 'forest', 'latent', 'network', 'linear', 'classifier')
  GROUP BY code, date
) f JOIN l ON l.code = f.code AND l.date = f.date
