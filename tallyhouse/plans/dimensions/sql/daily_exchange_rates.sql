-- uses: quoted_rates, dated_entries, all_days
FROM (
    FROM quoted_rates
    UNION ALL
    SELECT kurst, fcurr, fcurr, cal_date, 1, NULL
    FROM (SELECT DISTINCT kurst, fcurr FROM dated_entries WHERE tabname = 'tcurr'), all_days
)
WHERE rate_date BETWEEN '2015-07-01' AND '2025-07-01'
