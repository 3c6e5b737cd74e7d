SELECT CAST(d AS DATE) AS date
FROM (SELECT unnest(generate_series(DATE '2018-01-01', (SELECT max(date) FROM dominance_daily), INTERVAL 1 DAY)) AS d) AS s
