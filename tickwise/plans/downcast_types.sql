-- Price columns narrowed to float, repeats kept.
SELECT row_id, date, code, open::FLOAT AS open, high::FLOAT AS high, low::FLOAT AS low, close::FLOAT AS close,
       volume, adjustment_factor::FLOAT AS adjustment_factor, expected_dividend::FLOAT AS expected_dividend,
       supervision_flag, target::FLOAT AS target
FROM stock_prices
