SELECT DISTINCT symbol, problem FROM (
    SELECT DISTINCT b.symbol, 'missing_settings' AS problem FROM price_bars AS b
    WHERE NOT EXISTS (SELECT 1 FROM instruments AS i WHERE i.symbol = b.symbol)
    UNION ALL
    SELECT symbol, 'bad_grid' FROM instruments
    WHERE momentum_grid_step IS NULL OR momentum_grid_step <= 0 OR momentum_grid_start IS NULL
       OR momentum_grid_stop IS NULL OR momentum_grid_start > momentum_grid_stop
    UNION ALL
    SELECT symbol, 'bad_batch' FROM instruments WHERE batch_size IS NULL OR batch_size <= 0
    UNION ALL
    SELECT symbol, 'duplicate_symbol' FROM instruments GROUP BY symbol HAVING count(*) > 1
) AS p
