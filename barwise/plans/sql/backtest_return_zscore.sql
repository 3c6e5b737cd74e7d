SELECT symbol, row_index, point_id, squeeze_threshold, momentum_threshold, scaled_return
FROM (
    SELECT *,
           (cumulative_return - avg(cumulative_return) OVER b) / stddev_samp(cumulative_return) OVER b AS scaled_return,
           stddev_samp(cumulative_return) OVER b AS sd,
           CAST(row_number() OVER (PARTITION BY symbol, row_index ORDER BY squeeze_threshold, momentum_threshold) AS INTEGER) AS point_id
    FROM ({{batch_backtest_summary}}) AS s
    WHERE squeeze_threshold < 17
    WINDOW b AS (PARTITION BY symbol, row_index)
) AS z
WHERE sd IS NOT NULL AND sd <> 0
