SELECT date_index, scaled, CAST(CASE WHEN scaled >= 0.5 THEN 1 ELSE -1 END AS INTEGER) AS indicator,
       lead(log_return) OVER (ORDER BY date_index) AS lead_log_return,
       CASE WHEN scaled >= 0.5 THEN 1 ELSE -1 END * lead(log_return) OVER (ORDER BY date_index) AS adj_log_return
FROM (
    SELECT c.date_index, CASE WHEN max(cum) OVER () > min(cum) OVER () THEN (cum - min(cum) OVER ()) / (max(cum) OVER () - min(cum) OVER ()) END AS scaled
    FROM (SELECT date_index, sum(forecast) OVER (ORDER BY date_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
          FROM ({{kalman_forecast}}) AS k) AS c
) AS s
JOIN (SELECT day, log_return FROM ({{dominance_returns_join}}) AS d) AS r ON r.day = s.date_index
