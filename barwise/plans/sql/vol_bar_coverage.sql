SELECT r.symbol, CAST(r.ts AS DATE) AS date, count(*) AS iv_bars, count(c.ts) AS matched,
       strftime(min(r.ts), '%H:%M:%S') AS first_time, bool_or(r.shifted) AS shifted
FROM (
    SELECT symbol, CASE WHEN strftime(first_ts, '%H:%M:%S') = '10:30:00' THEN ts - INTERVAL 1 HOUR ELSE ts END AS ts,
           strftime(first_ts, '%H:%M:%S') = '10:30:00' AS shifted
    FROM (SELECT *, min(ts) OVER (PARTITION BY symbol, CAST(ts AS DATE)) AS first_ts FROM vol_bars) AS v
) AS r
LEFT JOIN ({{clean_bars}}) AS c ON c.symbol = r.symbol AND c.ts = r.ts
GROUP BY r.symbol, CAST(r.ts AS DATE)
