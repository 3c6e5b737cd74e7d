SELECT symbol, ts,
       CAST(round(m + sign(m) * 1e-9, 2) AS DECIMAL(10,2)) AS momentum
FROM (
    SELECT symbol, ts,
           regr_intercept(mom_x, n) OVER w + regr_slope(mom_x, n) OVER w * n AS m
    FROM ({{rolling_bands}}) AS r
    WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) AS f
