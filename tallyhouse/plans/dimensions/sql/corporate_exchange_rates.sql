-- uses: quoted_rates, dated_entries, all_days
SELECT tcurr AS target_currency, rate_date, rate FROM quoted_rates WHERE kurst = 'M' AND fcurr = 'USD'
UNION ALL
SELECT 'USD', cal_date, 1 FROM all_days
WHERE EXISTS (FROM dated_entries WHERE tabname = 'tcurr' AND kurst = 'M' AND fcurr = 'USD')
