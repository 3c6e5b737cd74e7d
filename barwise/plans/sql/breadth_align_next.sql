SELECT indicator, time, next_open AS open, next_close AS close, false AS is_newest
FROM (
    SELECT *, lead(open) OVER w AS next_open, lead(close) OVER w AS next_close, lead(time) OVER w AS next_time
    FROM ({{breadth_prints}}) AS p
    WINDOW w AS (PARTITION BY indicator ORDER BY time)
) AS a
WHERE next_time IS NOT NULL
UNION ALL
SELECT indicator, time, open, close, true AS is_newest
FROM (SELECT *, row_number() OVER (PARTITION BY indicator ORDER BY time DESC) AS rk FROM ({{breadth_prints}}) AS p) AS n
WHERE rk = 1 AND copies >= 2
