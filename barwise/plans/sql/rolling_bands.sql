-- Rolling values of every clean bar, rounded to 2 decimals before use.
SELECT symbol, ts, n, open, high, low, close, sma, sd, kc_sma, rng, hh, ll,
       sma + 2.0 * sd AS upper_bb, sma - 2.0 * sd AS lower_bb,
       kc_sma + 1.5 * rng AS upper_kc, kc_sma - 1.5 * rng AS lower_kc,
       CAST(close AS DOUBLE) - ((CAST(hh AS DOUBLE) + CAST(ll AS DOUBLE)) / 2.0 + CAST(sma AS DOUBLE)) / 2.0 AS mom_x
FROM (
    SELECT symbol, ts, n, open, high, low, close,
           CAST(round(avg(close) OVER w + 1e-9, 2) AS DECIMAL(12,2)) AS sma,
           CAST(round(stddev_samp(close) OVER w + 1e-9, 2) AS DECIMAL(12,2)) AS sd,
           CAST(round(avg(close) OVER w + 1e-9, 2) AS DECIMAL(12,2)) AS kc_sma,
           CAST(round(avg(high - low) OVER w + 1e-9, 2) AS DECIMAL(12,2)) AS rng,
           CAST(round(max(high) OVER w + 1e-9, 2) AS DECIMAL(12,2)) AS hh,
           CAST(round(min(low) OVER w + 1e-9, 2) AS DECIMAL(12,2)) AS ll
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM ({{clean_bars}}) AS c) AS b
    WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) AS s
