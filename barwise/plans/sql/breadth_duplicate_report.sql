SELECT indicator, time, count(*) AS copies, count(DISTINCT {'open': open, 'close': close}) AS distinct_values
FROM breadth_quotes
GROUP BY indicator, time
HAVING count(*) > 1
