-- Each bar 'train' up to and including day floor(G * 80 / 100) of the calendar, else 'test'.
WITH p AS (SELECT DISTINCT code, date FROM stock_prices),
cal AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS g FROM (SELECT DISTINCT date FROM p)),
g AS (SELECT max(g) AS g FROM cal)
SELECT p.code, p.date, cal.i::INT AS day_idx, CASE WHEN cal.i <= (cal.g * 80) // 100 THEN 'train' ELSE 'test' END AS role
FROM p JOIN cal USING (date)
