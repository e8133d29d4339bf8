-- Close and volume centred by the median and scaled by the IQR of training days.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx, count(*) OVER () AS g
      FROM (SELECT DISTINCT date FROM p)),
t AS (SELECT p.*, d.day_idx <= floor(d.g * 80 / 100) AS train FROM p JOIN d USING (date)),
q AS (SELECT quantile_cont(close, [0.25, 0.5, 0.75]) FILTER (WHERE train) AS qc,
             quantile_cont(volume::DOUBLE, [0.25, 0.5, 0.75]) FILTER (WHERE train) AS qv FROM t)
SELECT code, date,
       (close - qc[2]) / CASE WHEN qc[3] = qc[1] THEN 1 ELSE qc[3] - qc[1] END AS close_scaled,
       (volume - qv[2]) / CASE WHEN qv[3] = qv[1] THEN 1 ELSE qv[3] - qv[1] END AS volume_scaled
FROM t, q
