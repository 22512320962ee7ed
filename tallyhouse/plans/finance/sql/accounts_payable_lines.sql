-- uses: signed_lines, day_rates
SELECT belnr, bukrs, buzei, hwaer, lifnr, budat, due AS due_date, augdt, (bstat = 'V') IS TRUE AS is_parked,
    (rebzt = 'Z') IS TRUE AS is_instalment, (zlspr IN ('A', 'B')) IS TRUE AS is_blocked,
    -amount AS payable, round(-amount * to_eur, 2) AS payable_eur
FROM signed_lines
LEFT JOIN day_rates ON fcurr = hwaer AND rate_date = budat
WHERE rldnr = '0L' AND koart = 'K'
