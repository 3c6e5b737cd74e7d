SELECT c.symbol, c.ts, c.received_at, i.batch_size,
       CAST(floor((row_number() OVER (PARTITION BY c.symbol ORDER BY c.ts) - 1) / i.batch_size) * i.batch_size AS BIGINT) AS row_index
FROM ({{clean_bars}}) AS c
JOIN instruments AS i ON i.symbol = c.symbol
