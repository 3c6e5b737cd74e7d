SELECT symbol, batches, total_best_return, mean_trades,
       CAST(row_number() OVER (ORDER BY total_best_return DESC, symbol) AS INTEGER) AS rank
FROM (
    SELECT symbol, count(*) AS batches, sum(cumulative_return) AS total_best_return, avg(number_of_trades) AS mean_trades
    FROM ({{best_cell_per_batch}}) AS b
    GROUP BY symbol
) AS g
