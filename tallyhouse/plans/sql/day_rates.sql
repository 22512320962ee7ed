-- uses: quoted_rates, all_days
-- The rates into the two reporting currencies, one row per source currency and day.
-- A currency converts to itself even without a day.
SELECT fcurr, rate_date, max(rate) FILTER (tcurr = 'EUR') AS to_eur, max(rate) FILTER (tcurr = 'USD') AS to_usd
FROM (
    SELECT fcurr, tcurr, rate_date, rate FROM quoted_rates WHERE kurst = 'M'
    UNION ALL
    SELECT code, code, cal_date, 1::DECIMAL(18, 9)
    FROM (FROM all_days UNION ALL SELECT NULL), (VALUES ('EUR'), ('USD')) currencies(code)
)
GROUP BY ALL
