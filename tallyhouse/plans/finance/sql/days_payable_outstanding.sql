-- uses: booked_lines, periods_so_far, movements, valuations
WITH owed AS (
    SELECT bukrs, period_no, sum(if(due < '2025-07-01' OR rebzt = 'Z', -amount, 0)) AS added
    FROM booked_lines
    JOIN periods_so_far USING (bukrs, budat)
    WHERE koart = 'K'
    GROUP BY ALL
), sold AS (
    SELECT bukrs, period_no, fiscal_year, fiscal_period, period_end - period_start + 1 AS period_days,
        round(coalesce(sum(-quantity * (stored * factor)), 0), 6) AS cogs
    FROM movements m
    JOIN periods_so_far USING (bukrs, budat)
    ASOF LEFT JOIN (FROM valuations WHERE figure = 'stprs') v
        ON v.matnr = m.matnr AND v.werks = m.werks AND m.budat >= v.month_start
    WHERE bwart IN ('601', '602')
    GROUP BY ALL
)
SELECT bukrs, fiscal_year, fiscal_period, payables, cogs, period_days,
    payables::DOUBLE * period_days / nullif(cogs::DOUBLE, 0) AS dpo
FROM (SELECT *, sum(added) OVER (PARTITION BY bukrs ORDER BY period_no) AS payables FROM owed)
JOIN sold USING (bukrs, period_no)
