SELECT symbol, squeeze_threshold, momentum_threshold, count(*) AS batches, avg(cumulative_return) AS mean_return,
       sum(number_of_trades) AS total_trades, sum(number_of_positive_trades) / sum(number_of_trades) AS hit_ratio
FROM ({{batch_backtest_summary}}) AS s
GROUP BY symbol, squeeze_threshold, momentum_threshold
