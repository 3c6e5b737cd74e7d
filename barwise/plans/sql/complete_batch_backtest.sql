-- Batch summaries of complete batches only (as many bars as the batch size).
SELECT s.symbol, s.row_index, s.squeeze_threshold, s.momentum_threshold, s.number_of_trades,
       s.number_of_positive_trades, s.cumulative_return
FROM ({{batch_backtest_summary}}) AS s
JOIN ({{batch_catalog}}) AS c ON c.symbol = s.symbol AND c.row_index = s.row_index
WHERE c.complete
