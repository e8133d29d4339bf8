-- Bars of the newest supplemental date, one per code.
WITH p AS (SELECT DISTINCT date, code, open, high, low, close, volume FROM supplemental_prices
           WHERE date = (SELECT max(date) FROM supplemental_prices)),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY open NULLS FIRST, high NULLS FIRST,
             low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS rn FROM p)
SELECT date, code, open, high, low, close, volume FROM r WHERE rn = 1
