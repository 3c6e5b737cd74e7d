SELECT n.symbol, n.row_index, l.quantile, CAST(k.knn AS INTEGER) AS knn, n.target_id, n.neighbour_id,
       CAST(n.rank AS INTEGER) AS rank, n.distance, l.outcome
FROM (
    SELECT a.symbol, a.row_index, a.point_id AS target_id, b.point_id AS neighbour_id,
           sqrt(CAST(d2 AS DOUBLE)) AS distance,
           row_number() OVER (PARTITION BY a.symbol, a.row_index, a.point_id ORDER BY d2, b.point_id) AS rank
    FROM ({{backtest_return_zscore}}) AS a
    JOIN ({{backtest_return_zscore}}) AS b
      ON a.symbol = b.symbol AND a.row_index = b.row_index AND a.point_id <> b.point_id,
    LATERAL (SELECT CAST(a.squeeze_threshold - b.squeeze_threshold AS DECIMAL(18,6)) * CAST(a.squeeze_threshold - b.squeeze_threshold AS DECIMAL(18,6))
                    + (CAST(a.momentum_threshold AS DECIMAL(18,6)) - CAST(b.momentum_threshold AS DECIMAL(18,6)))
                    * (CAST(a.momentum_threshold AS DECIMAL(18,6)) - CAST(b.momentum_threshold AS DECIMAL(18,6))) AS d2) AS d
) AS n
JOIN (SELECT unnest([1, 2]) AS knn) AS k ON n.rank <= k.knn
JOIN ({{quantile_outcome_labels}}) AS l
  ON l.symbol = n.symbol AND l.row_index = n.row_index AND l.point_id = n.neighbour_id
WHERE l.outcome <> 0
