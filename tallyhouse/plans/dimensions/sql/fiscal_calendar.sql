-- uses: variant_days, all_days
SELECT periv, cal_date, fiscal_year, fiscal_period, least((fiscal_period + 2) // 3, 4) AS fiscal_quarter,
    if(fiscal_period <= 6, 1, 2) AS fiscal_half,
    1 + (cal_date - year_start + dayofweek(year_start)) // 7 AS fiscal_week,
    min(cal_date) OVER period AS period_start, max(cal_date) OVER period AS period_end
FROM (
    SELECT *, min(cal_date) OVER (PARTITION BY periv, fiscal_year) AS year_start
    FROM variant_days SEMI JOIN all_days USING (cal_date)
)
WINDOW period AS (PARTITION BY periv, fiscal_year, fiscal_period)
