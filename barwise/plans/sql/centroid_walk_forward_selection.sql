SELECT symbol, row_index, start_row, squeeze_threshold_centroid, momentum_threshold_centroid,
       CASE WHEN squeeze_threshold_centroid > 0 AND prev_sq > 0 THEN ln(squeeze_threshold_centroid / prev_sq) END AS squeeze_log_change,
       CASE WHEN momentum_threshold_centroid > 0 AND prev_mom > 0 THEN ln(momentum_threshold_centroid / prev_mom) END AS momentum_log_change
FROM (
    SELECT s.symbol, s.row_index, CAST(s.row_index + i.batch_size AS BIGINT) AS start_row,
           s.squeeze_threshold_centroid, s.momentum_threshold_centroid,
           CAST(lag(s.squeeze_threshold_centroid) OVER w AS DOUBLE) AS prev_sq,
           lag(s.momentum_threshold_centroid) OVER w AS prev_mom
    FROM ({{strategy_centroid_sweep}}) AS s
    JOIN instruments AS i ON i.symbol = s.symbol
    WHERE s.knn = 1 AND abs(s.quantile - 0.02) < 1e-9
      AND s.outcome = CASE WHEN i.positive_momentum_side = 'short' THEN 1 ELSE -1 END
    WINDOW w AS (PARTITION BY s.symbol ORDER BY s.row_index)
) AS p
