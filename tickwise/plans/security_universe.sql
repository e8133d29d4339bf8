-- Codes of the three price files with their first and last date and distinct dates.
WITH s AS (
  SELECT code, date FROM stock_prices UNION ALL SELECT code, date FROM secondary_prices
  UNION ALL SELECT code, date FROM supplemental_prices
)
SELECT code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS bars FROM s GROUP BY code
