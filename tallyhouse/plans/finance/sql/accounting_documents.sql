-- uses: booked_lines, company_days, day_rates
SELECT belnr, bukrs, buzei, racct, koart, budat, hwaer, amount, fiscal_year, fiscal_period,
    (amount * to_eur)::DOUBLE AS amount_eur
FROM booked_lines
LEFT JOIN company_days USING (bukrs, budat)
LEFT JOIN day_rates ON fcurr = hwaer AND rate_date = budat
