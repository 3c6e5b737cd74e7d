SELECT symbol, ts, close AS close_price, squeeze, momentum, cumulative_sqz_on, row_index
FROM ({{squeeze_frame}}) AS f
WHERE asset_class NOT IN ('equity', 'etf') OR row_index < last_row_index
