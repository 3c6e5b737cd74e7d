SELECT symbol, day,
       CASE WHEN quote_volume <> 0 THEN taker_buy_quote / quote_volume END AS taker_ratio,
       abs(open - lag(open) OVER (PARTITION BY symbol ORDER BY day)) / trades AS kyle_lambda
FROM ({{daily_ohlc_rollup}}) AS d
