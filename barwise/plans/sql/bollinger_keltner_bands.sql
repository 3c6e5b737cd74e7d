SELECT symbol, ts,
       CAST(upper_bb AS DECIMAL(12,2)) AS upper_bb, CAST(lower_bb AS DECIMAL(12,2)) AS lower_bb,
       CAST(upper_kc AS DECIMAL(12,2)) AS upper_kc, CAST(lower_kc AS DECIMAL(12,2)) AS lower_kc
FROM ({{rolling_bands}}) AS r
