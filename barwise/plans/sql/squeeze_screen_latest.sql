SELECT symbol, asset_class, ts, momentum, cumulative_sqz_on,
       CAST(row_number() OVER (PARTITION BY asset_class ORDER BY abs(momentum) DESC NULLS LAST, symbol) AS INTEGER) AS rank_in_class
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rk FROM ({{squeeze_frame}}) AS f
) AS l
WHERE rk = 1 AND squeeze = 'sqzOn' AND cumulative_sqz_on >= 7
