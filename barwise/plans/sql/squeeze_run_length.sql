SELECT symbol, ts, squeeze, cumulative_sqz_on,
       CASE WHEN squeeze = 'sqzOn' THEN
           max(CASE WHEN squeeze = 'sqzOn' AND (prev_squeeze IS NULL OR prev_squeeze <> 'sqzOn') THEN ts END)
               OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       END AS run_start
FROM ({{squeeze_frame}}) AS f
