-- Bars where a squeeze ends, with the run it ends and the momentum direction.
SELECT symbol, ts, CAST(prev_run AS BIGINT) AS run_length, momentum,
       CASE WHEN momentum > 0 THEN 'up' WHEN momentum < 0 THEN 'down' ELSE 'flat' END AS direction
FROM (SELECT *, lag(cumulative_sqz_on) OVER (PARTITION BY symbol ORDER BY ts) AS prev_run FROM ({{squeeze_frame}}) AS f) AS a
WHERE squeeze <> 'sqzOn' AND prev_squeeze = 'sqzOn'
