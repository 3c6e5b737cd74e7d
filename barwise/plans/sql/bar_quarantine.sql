SELECT bar_id, any_value(symbol) AS symbol, any_value(ts) AS ts, any_value(feed) AS feed, any_value(reason) AS reason
FROM (
    SELECT bar_id, symbol, ts, feed,
           CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
                WHEN high < low THEN 'high_below_low'
                WHEN volume IS NULL THEN 'null_volume' END AS reason
    FROM price_bars
) AS f
WHERE reason IS NOT NULL
GROUP BY bar_id
