SELECT symbol, max(ts) AS week_end, count(*) AS bars,
       count(*) FILTER (WHERE squeeze = 'sqzOn') / count(*) AS sqz_on_share,
       count(*) FILTER (WHERE squeeze <> 'sqzOn' AND prev_squeeze = 'sqzOn') AS releases,
       avg(CAST(momentum AS DOUBLE)) AS mean_momentum
FROM ({{squeeze_frame}}) AS f
GROUP BY symbol, CAST(ts AS DATE) - CAST(dayofweek(ts) AS INTEGER)
