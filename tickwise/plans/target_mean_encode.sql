-- Each bar with its security's mean label over the first 80% of trading days.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS day_idx, count(*) OVER () AS g
      FROM (SELECT DISTINCT date FROM p)),
t AS (SELECT p.*, d.day_idx <= floor(d.g * 80 / 100) AS train FROM p JOIN d USING (date)),
m AS (SELECT code, avg(target) AS s_avg FROM t WHERE train GROUP BY code)
SELECT t.code, t.date, m.s_avg FROM t LEFT JOIN m USING (code)
