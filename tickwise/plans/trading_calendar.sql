-- Distinct trading days with their ordinal, rows and rows on earlier days.
WITH d AS (SELECT date, count(*) AS rows FROM (SELECT DISTINCT * FROM stock_prices) GROUP BY date)
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS day_idx, rows,
       coalesce(sum(rows) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS row_offset
FROM d
