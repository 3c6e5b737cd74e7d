-- Latest delivery per (symbol, ts); invalid prices removed; trades repaired.
SELECT symbol, ts, bar_id, open, high, low, close, volume, quote_volume,
       CAST(CASE WHEN trades IS NULL OR trades = 0 THEN 1 ELSE trades END AS INTEGER) AS trades,
       taker_buy_base, taker_buy_quote, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, bar_id DESC) AS rk
    FROM price_bars
) AS d
WHERE rk = 1
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
