-- expected_dividend set to 0 for the lowest code, every other value kept.
SELECT row_id, date, code,
       CASE WHEN code = (SELECT min(code) FROM stock_prices) THEN 0.0 ELSE expected_dividend END AS expected_dividend
FROM stock_prices
