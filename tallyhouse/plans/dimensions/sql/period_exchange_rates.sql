-- uses: company_days, day_rates
WITH days AS (
    SELECT d.*, target_currency, if(target_currency = 'EUR', to_eur, to_usd) AS rate
    FROM company_days d
    JOIN config_entries c ON c.tabname = 't001' AND c.bukrs = d.bukrs
    JOIN day_rates r ON r.fcurr = c.waers AND rate_date = budat
    CROSS JOIN (VALUES ('EUR'), ('USD')) targets(target_currency)
    WHERE budat BETWEEN '2015-07-01' AND '2025-07-01'
)
SELECT bukrs, target_currency, fiscal_year, fiscal_period, count(*) AS rate_days,
    arg_max(rate, budat) AS closing_rate, max(rate) AS max_rate, avg(rate) AS avg_rate
FROM days
WHERE rate IS NOT NULL
GROUP BY ALL
