-- uses: booked_lines, company_days
FROM booked_lines
JOIN company_days USING (bukrs, budat)
WHERE coalesce(xreversal, '') = '' AND glaccount_type IN ('X', 'P', 'N')
