-- uses: booked_lines, periods_so_far
WITH periods AS (
    SELECT bukrs, hwaer, fiscal_year, fiscal_period,
        sum(if(koart = 'M', amount, 0)) AS purchases, sum(if(koart = 'K', -amount, 0)) AS period_payables
    FROM booked_lines
    JOIN periods_so_far USING (bukrs, budat)
    WHERE (koart = 'M' AND ebeln IS NOT NULL) OR (koart = 'K' AND blart = 'RE' AND augdt IS NULL)
    GROUP BY ALL
)
SELECT *, sum(period_payables) OVER so_far - period_payables AS opening, sum(period_payables) OVER so_far AS closing,
    purchases::DOUBLE / nullif((opening + closing)::DOUBLE / 2, 0) AS turnover
FROM periods
WINDOW so_far AS (PARTITION BY bukrs, hwaer ORDER BY fiscal_year, fiscal_period)
