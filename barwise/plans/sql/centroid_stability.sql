SELECT symbol, quantile, knn, outcome, count(*) AS batches,
       count(*) FILTER (WHERE prev_sq IS NOT NULL AND (squeeze_threshold_centroid <> prev_sq OR momentum_threshold_centroid <> prev_mom)) AS changes,
       CASE WHEN count(*) > 1 THEN count(*) FILTER (WHERE prev_sq IS NOT NULL AND (squeeze_threshold_centroid <> prev_sq OR momentum_threshold_centroid <> prev_mom)) / (count(*) - 1) END AS change_rate
FROM (
    SELECT *, lag(squeeze_threshold_centroid) OVER w AS prev_sq, lag(momentum_threshold_centroid) OVER w AS prev_mom
    FROM ({{strategy_centroid_sweep}}) AS s
    WINDOW w AS (PARTITION BY symbol, quantile, knn, outcome ORDER BY row_index)
) AS p
GROUP BY symbol, quantile, knn, outcome
