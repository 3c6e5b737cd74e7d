SELECT symbol, CAST(squeeze_threshold AS INTEGER) AS squeeze_threshold, momentum_threshold,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY squeeze_threshold, momentum_threshold) AS INTEGER) AS cell_id
FROM (
    SELECT symbol, round(momentum_grid_start + i * momentum_grid_step, 6) AS momentum_threshold,
           momentum_grid_start + i * momentum_grid_step AS v, momentum_grid_stop
    FROM (
        SELECT *, unnest(generate_series(0, CAST(floor((momentum_grid_stop + 1e-9 - momentum_grid_start) / momentum_grid_step) AS BIGINT) + 1)) AS i
        FROM instruments
        WHERE momentum_grid_start IS NOT NULL AND momentum_grid_stop IS NOT NULL
          AND momentum_grid_step IS NOT NULL AND momentum_grid_step > 0
    ) AS e
) AS lv
CROSS JOIN (SELECT unnest(generate_series(7, 16)) AS squeeze_threshold) AS s
WHERE v <= momentum_grid_stop + 1e-9
