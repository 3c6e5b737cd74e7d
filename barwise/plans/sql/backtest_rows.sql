SELECT f.symbol, f.ts, f.close AS close_price, f.squeeze, f.momentum, f.cumulative_sqz_on, f.row_index, f.n,
       f.batch_size, f.asset_class, f.positive_momentum_side, f.momentum_grid_step
FROM ({{squeeze_frame}}) AS f
WHERE f.asset_class NOT IN ('equity', 'etf') OR f.row_index < f.last_row_index
