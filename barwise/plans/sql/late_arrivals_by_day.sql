SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT ON (bar_id) bar_id, symbol, ts, received_at FROM price_bars) AS d
GROUP BY symbol, CAST(ts AS DATE)
