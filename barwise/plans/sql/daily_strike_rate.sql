SELECT c.symbol, CAST(c.ts AS DATE) AS date, round(c.open + 1e-9, 0) AS strike_price, m.fed_funds_rate / 100.0 AS risk_free_rate
FROM ({{clean_bars}}) AS c
JOIN ({{macro_forward_fill}}) AS m ON m.date = CAST(c.ts AS DATE)
WHERE CAST(c.ts AS TIME) = TIME '10:00:00'
