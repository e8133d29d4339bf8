-- Rows 1000 to 1999 of the panel in (date, code) order.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
o AS (SELECT (row_number() OVER (ORDER BY date, code) - 1)::BIGINT AS position, date, code, close FROM p)
SELECT * FROM o WHERE position >= 1000 AND position < 2000
