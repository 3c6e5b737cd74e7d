SELECT symbol, row_index, count(*) AS late_bars, max(received_at) AS last_arrival
FROM (
    SELECT *, max(ts) OVER (PARTITION BY symbol, row_index) AS finish_ts FROM ({{numbered_batches}}) AS b
) AS f
WHERE received_at > finish_ts + INTERVAL 1 HOUR
GROUP BY symbol, row_index
