SELECT d.symbol, d.day, d.close, m.fed_funds_rate, m.cpi_yoy,
       CAST(CASE WHEN m.cpi_yoy >= 2 THEN 1 WHEN m.cpi_yoy < 2 THEN -1 END AS INTEGER) AS inflation_rate_factor
FROM ({{daily_ohlc_rollup}}) AS d
ASOF LEFT JOIN ({{macro_forward_fill}}) AS m ON d.day >= m.date
