SELECT t.symbol, t.row_index, t.squeeze_threshold, t.momentum_threshold,
       count(*) AS number_of_trades,
       count(*) FILTER (WHERE t.log_return >= 0) AS number_of_positive_trades,
       sum(t.log_return) AS cumulative_return,
       any_value(f.finish_timestamp) AS finish_timestamp
FROM ({{trade_returns}}) AS t
JOIN (SELECT symbol, row_index, max(ts) AS finish_timestamp FROM ({{backtest_rows}}) AS b GROUP BY symbol, row_index) AS f
  ON f.symbol = t.symbol AND f.row_index = t.row_index
WHERE t.log_return IS NOT NULL AND t.row_index > 0
GROUP BY t.symbol, t.row_index, t.squeeze_threshold, t.momentum_threshold
