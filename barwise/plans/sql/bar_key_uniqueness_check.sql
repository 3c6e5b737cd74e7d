SELECT 'bar_id' AS "check", CAST(bar_id AS VARCHAR) AS key_text, count(*) AS occurrences
FROM price_bars GROUP BY bar_id HAVING count(*) > 1
UNION ALL
SELECT 'symbol_ts', symbol || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), count(DISTINCT bar_id)
FROM price_bars GROUP BY symbol, ts HAVING count(DISTINCT bar_id) > 1
