SELECT date, series, last_published, CAST(date - last_published AS INTEGER) AS days_stale FROM (
    SELECT date, 'fed_funds_rate' AS series, max(CASE WHEN fed_funds_rate IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'ten_year_inflation_rate' AS series, max(CASE WHEN ten_year_inflation_rate IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'treasury_2y' AS series, max(CASE WHEN treasury_2y IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'treasury_10y' AS series, max(CASE WHEN treasury_10y IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'credit_spread_baa' AS series, max(CASE WHEN credit_spread_baa IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'initial_claims' AS series, max(CASE WHEN initial_claims IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'm2_growth' AS series, max(CASE WHEN m2_growth IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'cpi_yoy' AS series, max(CASE WHEN cpi_yoy IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'unemployment_rate' AS series, max(CASE WHEN unemployment_rate IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'retail_sales_mom' AS series, max(CASE WHEN retail_sales_mom IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'industrial_production' AS series, max(CASE WHEN industrial_production IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT date, 'gdp_growth' AS series, max(CASE WHEN gdp_growth IS NOT NULL THEN date END) OVER w AS last_published FROM macro_daily WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) AS s
