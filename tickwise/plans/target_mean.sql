-- Mean of the non-null label per security.
SELECT code, avg(target) AS target_mean, count(target) AS labelled
FROM (SELECT DISTINCT * FROM stock_prices) GROUP BY code
