SELECT z.symbol, z.row_index, b.quantile, z.point_id,
       CAST(CASE WHEN z.scaled_return >= b.upper_quantile - 1e-9 THEN 1
                 WHEN z.scaled_return <= b.lower_quantile + 1e-9 THEN -1 ELSE 0 END AS INTEGER) AS outcome,
       b.lower_quantile, b.upper_quantile
FROM ({{backtest_return_zscore}}) AS z
JOIN ({{quantile_bounds}}) AS b ON b.symbol = z.symbol AND b.row_index = z.row_index
