-- Lower (q) and upper (1-q) continuous percentiles of every batch, q = 0.01 .. 0.20.
SELECT symbol, row_index, CAST(([0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12, 0.13, 0.14, 0.15, 0.16, 0.17, 0.18, 0.19, 0.20])[i] AS DOUBLE) AS quantile, lo[i] AS lower_quantile, hi[i] AS upper_quantile
FROM (
    SELECT symbol, row_index,
           quantile_cont(scaled_return, [0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12, 0.13, 0.14, 0.15, 0.16, 0.17, 0.18, 0.19, 0.20]) AS lo,
           quantile_cont(scaled_return, [0.99, 0.98, 0.97, 0.96, 0.95, 0.94, 0.93, 0.92, 0.91, 0.90, 0.89, 0.88, 0.87, 0.86, 0.85, 0.84, 0.83, 0.82, 0.81, 0.80]) AS hi
    FROM ({{backtest_return_zscore}}) AS z
    GROUP BY symbol, row_index
) AS p, range(1, 21) AS r(i)
