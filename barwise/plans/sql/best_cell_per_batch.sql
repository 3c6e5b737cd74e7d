SELECT symbol, row_index, squeeze_threshold, momentum_threshold, cumulative_return, number_of_trades, cells_traded
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, row_index
                                 ORDER BY round(cumulative_return, 9) DESC, number_of_trades DESC, squeeze_threshold, momentum_threshold) AS rk,
           count(*) OVER (PARTITION BY symbol, row_index) AS cells_traded
    FROM ({{batch_backtest_summary}}) AS s
) AS r
WHERE rk = 1
