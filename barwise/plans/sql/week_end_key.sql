SELECT symbol, ts, max(ts) OVER (PARTITION BY symbol, CAST(ts AS DATE) - CAST(dayofweek(ts) AS INTEGER)) AS week_end
FROM ({{clean_bars}}) AS c
