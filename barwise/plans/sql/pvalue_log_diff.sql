SELECT date_index, pvalue_ar1, y FROM (
    SELECT date_index, pvalue_ar1, ln(1 + pvalue_ar1) - ln(1 + lag(pvalue_ar1) OVER (ORDER BY date_index)) AS y
    FROM garch_fits WHERE pvalue_ar1 IS NOT NULL
) AS d WHERE y IS NOT NULL
