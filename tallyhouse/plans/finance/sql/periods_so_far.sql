-- uses: company_days
-- The days of each company's periods up to the one that holds the day before the key date.
SELECT d.*
FROM company_days d
JOIN company_days latest ON latest.bukrs = d.bukrs AND latest.budat = '2025-06-30' AND d.period_no <= latest.period_no
