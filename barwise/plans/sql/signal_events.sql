SELECT symbol, row_index, squeeze_threshold, momentum_threshold, ts, status_point, close_price
FROM (
    SELECT *,
           row_number() OVER c AS pos,
           count(*) FILTER (WHERE status_point = 'exit') OVER (c ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS exits
    FROM (
        SELECT b.symbol, b.row_index, g.squeeze_threshold, g.momentum_threshold, b.ts, b.close_price,
               CASE WHEN b.squeeze = 'sqzOn' AND b.prev IN ('sqzOff', 'noSqz') AND b.momentum > 0 AND b.momentum <= g.momentum_threshold
                        THEN CASE WHEN b.positive_momentum_side = 'short' THEN 'short_entry' ELSE 'long_entry' END
                    WHEN b.squeeze = 'sqzOn' AND b.prev IN ('sqzOff', 'noSqz') AND b.momentum < 0 AND -g.momentum_threshold <= b.momentum
                        THEN CASE WHEN b.positive_momentum_side = 'short' THEN 'long_entry' ELSE 'short_entry' END
                    WHEN b.squeeze <> 'sqzOn' AND b.prev = 'sqzOn' THEN 'exit'
                    WHEN b.squeeze = 'sqzOn' AND b.prev = 'sqzOn' AND b.cumulative_sqz_on = g.squeeze_threshold THEN 'exit'
               END AS status_point
        FROM (SELECT *, lag(squeeze) OVER (PARTITION BY symbol, row_index ORDER BY ts) AS prev FROM ({{backtest_rows}}) AS r) AS b
        JOIN ({{threshold_grid}}) AS g ON g.symbol = b.symbol
    ) AS l
    WHERE status_point IS NOT NULL
    WINDOW c AS (PARTITION BY symbol, row_index, squeeze_threshold, momentum_threshold ORDER BY ts)
) AS k
WHERE pos > exits
