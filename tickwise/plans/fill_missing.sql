-- Missing numbers as 0 and missing flags as false, repeats kept.
SELECT row_id, date, coalesce(code, 0) AS code, coalesce(CASE WHEN isnan(open) THEN 0 ELSE open END, 0) AS open, coalesce(CASE WHEN isnan(high) THEN 0 ELSE high END, 0) AS high, coalesce(CASE WHEN isnan(low) THEN 0 ELSE low END, 0) AS low,
       coalesce(CASE WHEN isnan(close) THEN 0 ELSE close END, 0) AS close, coalesce(volume, 0) AS volume, coalesce(CASE WHEN isnan(adjustment_factor) THEN 0 ELSE adjustment_factor END, 0) AS adjustment_factor,
       coalesce(CASE WHEN isnan(expected_dividend) THEN 0 ELSE expected_dividend END, 0) AS expected_dividend, coalesce(supervision_flag, false) AS supervision_flag,
       coalesce(CASE WHEN isnan(target) THEN 0 ELSE target END, 0) AS target
FROM secondary_prices
