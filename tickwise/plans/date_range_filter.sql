-- Rows of 2018, both bounds inclusive, repeats kept.
SELECT row_id, date, code, close, volume, target FROM stock_prices
WHERE date >= DATE '2018-01-01' AND date <= DATE '2018-12-31'
