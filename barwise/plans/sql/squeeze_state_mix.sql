SELECT symbol, day, squeeze, bars, bars / sum(bars) OVER (PARTITION BY symbol, day) AS share
FROM (SELECT symbol, CAST(ts AS DATE) AS day, squeeze, count(*) AS bars FROM ({{squeeze_frame}}) AS f GROUP BY ALL) AS g
