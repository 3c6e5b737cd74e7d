SELECT r.day, r.log_return, d.dominance, g.predicted_sigma
FROM (
    SELECT day, ln(close / lag(close) OVER (ORDER BY day)) AS log_return
    FROM ({{daily_ohlc_rollup}}) AS x WHERE symbol = 'ORBX-USD'
) AS r
JOIN dominance_daily AS d ON d.date = r.day
JOIN (SELECT date_index, lead(sigma) OVER (ORDER BY date_index) AS predicted_sigma FROM garch_sigma) AS g ON g.date_index = r.day
