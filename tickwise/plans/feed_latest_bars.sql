-- Per row_id: its latest delivery (ties: greater close, null last, then lower code) and delivery count; late when a bar of the
-- first delivery's code with a later date was received strictly before that first delivery.
WITH f AS (SELECT * FROM daily_feed),
firsts AS (
  SELECT row_id, count(*)::INT AS deliveries,
         arg_min(struct_pack(d := date, c := code, t := received_at), (received_at, code, date)) AS fd
  FROM f GROUP BY row_id
),
best AS (
  SELECT row_id,
         arg_max(struct_pack(date := date, code := code, close := close, volume := volume, received_at := received_at),
                 (received_at, close IS NOT NULL, close, -code)) AS b
  FROM f GROUP BY row_id
)
SELECT best.row_id, b.date AS date, b.code AS code, b.close AS close, b.volume AS volume, b.received_at AS received_at,
       EXISTS (SELECT 1 FROM f f2 WHERE f2.code = fd.c AND f2.date > fd.d AND f2.received_at < fd.t) AS late,
       firsts.deliveries
FROM best JOIN firsts USING (row_id)
