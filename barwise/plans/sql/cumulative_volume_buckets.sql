SELECT symbol, ts, cum_quote, cum_base,
       floor(cum_quote / 3e10) * 3e10 AS dollar_bucket,
       floor(cum_base / 1e6) * 1e6 AS base_bucket
FROM (
    SELECT symbol, ts,
           sum(coalesce(quote_volume, 0)) OVER w AS cum_quote,
           sum(coalesce(volume, 0)) OVER w AS cum_base
    FROM ({{clean_bars}}) AS c
    WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) AS s
