SELECT symbol, ts, call_close_price,
       CASE WHEN close <> pc THEN (call_close_price - pcall) / (close - pc) END AS delta,
       CASE WHEN ttm <> pt THEN (call_close_price - pcall) / (ttm - pt)
            WHEN ttm = pt AND call_close_price > pcall THEN 'infinity'::DOUBLE
            WHEN ttm = pt AND call_close_price < pcall THEN '-infinity'::DOUBLE
            WHEN ttm = pt AND call_close_price = pcall THEN 'nan'::DOUBLE END AS theta,
       CASE WHEN iv_close <> pv THEN (call_close_price - pcall) / (100 * (iv_close - pv)) END AS vega
FROM (
    SELECT *, lag(call_close_price) OVER w AS pcall, lag(close) OVER w AS pc, lag(ttm) OVER w AS pt, lag(iv_close) OVER w AS pv
    FROM ({{option_prices}}) AS o
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
) AS g
