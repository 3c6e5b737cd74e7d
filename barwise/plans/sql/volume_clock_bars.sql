SELECT symbol, CAST(floor(cum / 1e7) AS BIGINT) AS bucket, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       count(*) AS bars, sum(quote_volume) AS quote_volume
FROM (
    SELECT *, sum(coalesce(quote_volume, 0)) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM ({{clean_bars}}) AS c
) AS s
GROUP BY ALL
