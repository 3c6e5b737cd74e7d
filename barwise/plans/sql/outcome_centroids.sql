SELECT symbol, row_index, quantile, knn, outcome,
       CAST(round(sq_mean + 1e-9) AS INTEGER) AS squeeze_threshold_centroid,
       CAST(CASE WHEN step = 10 THEN round(mom_mean / 10 + 1e-9) * 10
                 WHEN step = 0.05 THEN round(mom_mean / 10 + 1e-9, 2) * 10
                 WHEN step = 0.03 THEN ceil(round(mom_mean * 100 + 1e-9) / 3) * 3 / 100
                 ELSE round(mom_mean / step + 1e-9) * step END AS DOUBLE) AS momentum_threshold_centroid,
       members, finish_timestamp
FROM (
    SELECT m.symbol, m.row_index, m.quantile, m.knn, m.outcome,
           avg(CAST(z.squeeze_threshold AS DOUBLE)) AS sq_mean, avg(z.momentum_threshold) AS mom_mean,
           count(*) AS members, any_value(i.momentum_grid_step) AS step, max(z.finish_timestamp) AS finish_timestamp
    FROM (SELECT DISTINCT symbol, row_index, quantile, knn, outcome, target_id FROM ({{knn_grid_neighbours}}) AS k) AS m
    JOIN (SELECT s.*, f.finish_timestamp FROM ({{backtest_return_zscore}}) AS s
          JOIN (SELECT symbol, row_index, max(ts) AS finish_timestamp FROM ({{backtest_rows}}) AS b GROUP BY ALL) AS f
            USING (symbol, row_index)) AS z
      ON z.symbol = m.symbol AND z.row_index = m.row_index AND z.point_id = m.target_id
    JOIN instruments AS i ON i.symbol = m.symbol
    GROUP BY ALL
) AS g
