-- Normalised Hermite function of degree 115 of each security's mean label, by the stable recurrence.
WITH RECURSIVE m AS (
  SELECT code, avg(target) AS x FROM (SELECT DISTINCT * FROM stock_prices) GROUP BY code
),
h(code, x, k, a, b) AS (
  SELECT code, x, 1, pow(pi(), -0.25) * exp(-x * x / 2), sqrt(2) * x * pow(pi(), -0.25) * exp(-x * x / 2) FROM m
  UNION ALL
  SELECT code, x, k + 1, b, sqrt(2.0 / (k + 1)) * x * b - sqrt(k / (k + 1.0)) * a FROM h WHERE k < 115
)
SELECT code, x AS s_avg, b AS hermite_115 FROM h WHERE k = 115
