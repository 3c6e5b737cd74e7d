SELECT CAST(date + INTERVAL 1 DAY AS DATE) AS date,
       last_value(fed_funds_rate IGNORE NULLS) OVER w AS fed_funds_rate,
       last_value(ten_year_inflation_rate IGNORE NULLS) OVER w AS ten_year_inflation_rate,
       last_value(treasury_2y IGNORE NULLS) OVER w AS treasury_2y,
       last_value(treasury_10y IGNORE NULLS) OVER w AS treasury_10y,
       last_value(credit_spread_baa IGNORE NULLS) OVER w AS credit_spread_baa,
       last_value(initial_claims IGNORE NULLS) OVER w AS initial_claims,
       last_value(m2_growth IGNORE NULLS) OVER w AS m2_growth,
       last_value(cpi_yoy IGNORE NULLS) OVER w AS cpi_yoy,
       last_value(unemployment_rate IGNORE NULLS) OVER w AS unemployment_rate,
       last_value(retail_sales_mom IGNORE NULLS) OVER w AS retail_sales_mom,
       last_value(industrial_production IGNORE NULLS) OVER w AS industrial_production,
       last_value(gdp_growth IGNORE NULLS) OVER w AS gdp_growth
FROM macro_daily
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
