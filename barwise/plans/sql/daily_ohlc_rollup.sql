SELECT symbol, CAST(ts AS DATE) AS day, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, count(*) AS bars, sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       CAST(sum(trades) AS BIGINT) AS trades, sum(taker_buy_quote) AS taker_buy_quote,
       sum(quote_volume) / sum(trades) AS avg_quote_per_trade
FROM ({{clean_bars}}) AS c
GROUP BY symbol, CAST(ts AS DATE)
