SELECT indicator, time, pick.open AS open, pick.close AS close, copies
FROM (
    SELECT indicator, time,
           arg_min({'open': open, 'close': close},
                   {'no_close': close IS NULL, 'o': open, 'c': coalesce(close, 0.0)}) AS pick,
           count(*) AS copies
    FROM breadth_quotes GROUP BY indicator, time
) AS g
