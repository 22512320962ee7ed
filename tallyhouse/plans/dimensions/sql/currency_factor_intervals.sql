-- uses: dated_entries
SELECT f.fcurr, f.tcurr, starts AS valid_from,
    coalesce(lead(starts) OVER (PARTITION BY f.fcurr, f.tcurr ORDER BY starts) - 1, DATE '9999-12-31') AS valid_to,
    coalesce(a.currdec, 2) AS from_decimals, coalesce(b.currdec, 2) AS to_decimals,
    power(10, to_decimals - from_decimals) * coalesce(f.ffact, 1) / nullif(coalesce(f.tfact, 1), 0) AS factor
FROM dated_entries f
LEFT JOIN config_entries a ON a.tabname = 'tcurx' AND a.waers = f.fcurr
LEFT JOIN config_entries b ON b.tabname = 'tcurx' AND b.waers = f.tcurr
WHERE f.tabname = 'tcurf' AND f.kurst = 'M'
