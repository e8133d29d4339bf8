-- Supplemental history followed by the feed; absent columns are null.
SELECT row_id, date, code, open, high, low, close, volume, adjustment_factor, expected_dividend, supervision_flag, target, NULL::TIMESTAMPTZ AS received_at FROM supplemental_prices
UNION ALL
SELECT row_id, date, code, open, high, low, close, volume, adjustment_factor, expected_dividend,
       supervision_flag, NULL::DOUBLE AS target, received_at FROM daily_feed
