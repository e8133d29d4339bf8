-- Prices divided by the product of all earlier split factors of the security.
WITH p AS (SELECT DISTINCT * FROM stock_prices),
a AS (
  SELECT *, coalesce(product(coalesce(adjustment_factor, 1)) OVER (PARTITION BY code ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS f
  FROM p
)
SELECT code, date, open / f AS open, high / f AS high, low / f AS low, close / f AS close, volume FROM a
