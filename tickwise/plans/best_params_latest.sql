-- Latest tuned value of every (model, param), trimmed; the greatest value on tied times.
WITH t AS (SELECT model, param, regexp_replace(value, '^\s+|\s+$', '', 'g') AS value, tuned_at FROM tuned_params),
m AS (SELECT model, param, max(tuned_at) AS tuned_at FROM t GROUP BY model, param)
SELECT t.model, t.param, max(t.value) AS value, m.tuned_at
FROM t JOIN m ON t.model = m.model AND t.param = m.param AND t.tuned_at = m.tuned_at
GROUP BY t.model, t.param, m.tuned_at
