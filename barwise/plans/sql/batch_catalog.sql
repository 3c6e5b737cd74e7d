SELECT symbol, row_index, count(*) AS bars, min(ts) AS first_ts, max(ts) AS finish_ts, count(*) = any_value(batch_size) AS complete
FROM ({{numbered_batches}}) AS b
GROUP BY symbol, row_index
