-- uses: posting_days
-- Each day's fiscal period under each variant.
WITH listed AS (
    SELECT v.periv, cal_date, year(cal_date) + e.reljr AS fiscal_year, e.poper AS fiscal_period
    FROM config_entries v
    CROSS JOIN posting_days
    JOIN config_entries e ON e.tabname = 't009b' AND e.periv = v.periv AND e.bdatj IN (0, year(cal_date))
        AND e.bumon * 100 + e.butag >= month(cal_date) * 100 + day(cal_date)
    WHERE v.tabname = 't009' AND coalesce(v.xkale, '') = ''
    QUALIFY row_number() OVER (PARTITION BY v.periv, cal_date ORDER BY e.bumon, e.butag, e.bdatj DESC) = 1
), days AS (
    FROM listed WHERE fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
    UNION ALL
    SELECT periv, cal_date, year(cal_date), month(cal_date)
    FROM config_entries, posting_days
    WHERE tabname = 't009' AND xkale <> '' AND periv IS NOT NULL
)
SELECT *, min(cal_date) OVER period AS period_start, max(cal_date) OVER period AS period_end
FROM days
WINDOW period AS (PARTITION BY periv, fiscal_year, fiscal_period)
