-- Day of week (Monday = 1) and Monday-to-Friday flags of each distinct feed bar.
WITH f AS (SELECT row_id, arg_max(date, received_at) AS date FROM daily_feed GROUP BY row_id)
SELECT row_id, date, isodow(date)::INT AS weekday,
       (isodow(date) = 1)::INT AS is_mon, (isodow(date) = 2)::INT AS is_tue, (isodow(date) = 3)::INT AS is_wed,
       (isodow(date) = 4)::INT AS is_thu, (isodow(date) = 5)::INT AS is_fri
FROM f
