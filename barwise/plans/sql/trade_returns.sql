SELECT symbol, row_index, squeeze_threshold, momentum_threshold, ts, status_point,
       CASE WHEN log_return IS NOT NULL THEN prev_ts END AS entry_ts, log_return
FROM (
    SELECT *,
           CASE WHEN status_point = 'exit' AND prev_status = 'long_entry' THEN ln(close_price / prev_close)
                WHEN status_point = 'exit' AND prev_status = 'short_entry' THEN -ln(close_price / prev_close) END AS log_return
    FROM (
        SELECT *, lag(status_point) OVER c AS prev_status, lag(close_price) OVER c AS prev_close, lag(ts) OVER c AS prev_ts
        FROM ({{signal_events}}) AS e
        WINDOW c AS (PARTITION BY symbol, row_index, squeeze_threshold, momentum_threshold ORDER BY ts)
    ) AS p
) AS r
