-- Up/down label and move size.
SELECT code, date, (CASE WHEN target > 0 THEN 1 ELSE 0 END)::INT AS label, coalesce(abs(target), 0) AS weight
FROM (SELECT DISTINCT * FROM stock_prices)
