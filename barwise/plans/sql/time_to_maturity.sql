SELECT symbol, ts, expiry, (epoch_us(expiry) - epoch_us(ts)) / 1e6 / (365 * 86400) AS ttm
FROM (
    SELECT symbol, ts,
           CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL '15:55:00'
           + to_days(CAST(28 + CASE WHEN dayofweek(ts) <= 5 THEN 5 - dayofweek(ts) ELSE 5 + 7 - dayofweek(ts) END AS INTEGER)) AS expiry
    FROM ({{clean_bars}}) AS c
) AS e
