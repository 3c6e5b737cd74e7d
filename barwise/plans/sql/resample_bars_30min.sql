SELECT symbol, time_bucket(INTERVAL 30 MINUTE, ts) AS ts_bucket, arg_min(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, ts) AS close, count(*) AS bars, sum(volume) AS volume
FROM ({{clean_bars}}) AS c
GROUP BY ALL
