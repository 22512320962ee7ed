-- uses: decimal_factors
-- Journal lines with their true, signed amount and their due date.
SELECT j.*, coalesce(d.factor, 1.0) AS factor,
    (if(shkzg = 'H', -dmbtr, dmbtr)::DECIMAL(19, 2) * coalesce(d.factor, 1.0))::DECIMAL(20, 6) AS amount,
    coalesce(zfbdt, bldat)
        + if(koart = 'D' AND shkzg = 'H' AND coalesce(rebzg, '') = '', 0, coalesce(zbd3t, zbd2t, zbd1t, 0)) AS due
FROM journal_lines j
LEFT JOIN decimal_factors d ON listed_currency = hwaer
