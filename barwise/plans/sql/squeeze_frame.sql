-- Indicator rows before any batch is dropped, with settings and run length.
SELECT *,
       CAST(CASE WHEN squeeze = 'sqzOn' THEN n - coalesce(last_off, 0) ELSE 0 END AS BIGINT) AS cumulative_sqz_on,
       CAST(floor((n - 1) / batch_size) * batch_size AS BIGINT) AS row_index,
       CAST(floor((total - 1) / batch_size) * batch_size AS BIGINT) AS last_row_index
FROM (
    SELECT *,
           max(CASE WHEN squeeze <> 'sqzOn' THEN n END)
               OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_off,
           lag(squeeze) OVER (PARTITION BY symbol ORDER BY n) AS prev_squeeze,
           count(*) OVER (PARTITION BY symbol) AS total
    FROM (
        SELECT r.symbol, r.ts, r.n, r.close,
               CASE WHEN i.session_close_override AND hour(r.ts) IN (9, 15) AND minute(r.ts) >= 30 THEN 'sqzOff'
                    WHEN r.lower_bb > r.lower_kc AND r.upper_bb < r.upper_kc THEN 'sqzOn'
                    WHEN r.lower_bb < r.lower_kc AND r.upper_bb > r.upper_kc THEN 'sqzOff'
                    ELSE 'noSqz' END AS squeeze,
               m.momentum,
               i.asset_class, i.batch_size, i.positive_momentum_side, i.momentum_grid_step
        FROM ({{rolling_bands}}) AS r
        JOIN ({{momentum_oscillator}}) AS m ON m.symbol = r.symbol AND m.ts = r.ts
        JOIN instruments AS i ON i.symbol = r.symbol
    ) AS q
) AS z
