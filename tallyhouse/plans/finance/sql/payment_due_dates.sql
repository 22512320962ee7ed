-- uses: booked_lines
SELECT belnr, bukrs, buzei, koart, if(koart = 'D', kunnr, lifnr) AS partner_id,
    if(augbl <> '', 'cleared', 'open') AS item_state, amount, due AS net_due,
    if(coalesce(zbd1t, zbd2t) IS NULL, due, zfbdt + zbd1t) AS discount1_due,
    if(zbd2t IS NULL, due, zfbdt + zbd2t) AS discount2_due
FROM booked_lines
WHERE koart IN ('D', 'K')
