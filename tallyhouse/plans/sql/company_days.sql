-- uses: variant_days
-- Each company's fiscal period by posting date.
SELECT bukrs, cal_date AS budat, fiscal_year, fiscal_period, fiscal_year * 1000 + fiscal_period AS period_no,
    period_start, period_end
FROM config_entries
JOIN variant_days USING (periv)
WHERE tabname = 't001'
