WITH RECURSIVE obs AS (
    SELECT row_number() OVER (ORDER BY date_index) AS t, date_index, y FROM ({{pvalue_log_diff}}) AS p
),
k(t, date_index, y, forecast, a, p) AS (
    SELECT t, date_index, y, 0.0::DOUBLE, 0.0 + (0.0 / (0.0 + 0.01)) * (y - 0.0), 0.0 - 0.0 * 0.0 / (0.0 + 0.01) + 0.0001
    FROM obs WHERE t = 1
    UNION ALL
    SELECT o.t, o.date_index, o.y, k.a, k.a + (k.p / (k.p + 0.01)) * (o.y - k.a), k.p - k.p * k.p / (k.p + 0.01) + 0.0001
    FROM k JOIN obs AS o ON o.t = k.t + 1
)
SELECT date_index, y, forecast FROM k
