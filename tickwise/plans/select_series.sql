-- Bars of the lowest code.
SELECT DISTINCT date, code, open, high, low, close, volume, target FROM (SELECT DISTINCT * FROM stock_prices)
WHERE code = (SELECT min(code) FROM stock_prices)
