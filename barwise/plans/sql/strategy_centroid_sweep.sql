SELECT symbol, row_index, quantile, knn, outcome, squeeze_threshold_centroid, momentum_threshold_centroid, finish_timestamp
FROM ({{outcome_centroids}}) AS c
