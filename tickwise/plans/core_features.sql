-- The 21 core features on split-adjusted prices with every gap as 0, plus the label (0 when missing).
WITH p AS (SELECT DISTINCT * FROM stock_prices),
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
SELECT code, date,
  coalesce(CASE WHEN isnan(open) THEN NULL ELSE open END, 0) AS open,
  coalesce(CASE WHEN isnan(high) THEN NULL ELSE high END, 0) AS high,
  coalesce(CASE WHEN isnan(low) THEN NULL ELSE low END, 0) AS low,
  coalesce(CASE WHEN isnan(close) THEN NULL ELSE close END, 0) AS close,
  coalesce(volume, 0) AS volume,
  coalesce(CASE WHEN isnan(expected_dividend) THEN NULL ELSE expected_dividend END, 0) AS expected_dividend,
  coalesce(volume_ratio, 0) AS volume_ratio,
  coalesce(upper_rel, 0) AS upper_rel, coalesce(lower_rel, 0) AS lower_rel,
  coalesce(ma_60, 0) AS ma_60, coalesce(ma_5, 0) AS ma_5, coalesce(ma_25, 0) AS ma_25,
  coalesce(ma_cross, 0) AS ma_cross, coalesce(ma_cross_lag_1, 0) AS ma_cross_lag_1,
  coalesce(ma_cross_lag_2, 0) AS ma_cross_lag_2,
  coalesce(close - ma_5, 0) AS diff_ma_5, coalesce(close - ma_25, 0) AS diff_ma_25,
  coalesce(body, 0) AS body,
  coalesce(close / nullif(ma_25, 0) - 1, 0) AS div_ma,
  coalesce((close - ma_25) / nullif(sd_25, 0), 0) AS zscore,
  coalesce(CASE WHEN k >= 14 THEN gains / nullif(moves, 0) END, 0) AS rsi,
  coalesce(CASE WHEN isnan(target) THEN NULL ELSE target END, 0) AS target
FROM g
