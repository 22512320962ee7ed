-- What stored money of a listed currency is multiplied by.
SELECT waers AS listed_currency, power(10, 2 - coalesce(currdec, 0))::DECIMAL(7, 4) AS factor
FROM config_entries
WHERE tabname = 'tcurx'
