-- uses: purchase_totals
SELECT ebeln, ebelp, lifnr, list_max([s.eindt FOR s IN schedule]) AS due_date,
    coalesce(net_receipts, 0) AS received, coalesce(sent_back, 0) AS rejected,
    (elikz IS DISTINCT FROM 'X' AND due_date < '2025-07-01') IS TRUE AS past_due,
    if(elikz = 'X', coalesce(received_on - bedat, 0), NULL) AS cycle_days,
    if(elikz = 'X', (received_on <= due_date) IS TRUE, NULL) AS on_time,
    if(elikz = 'X', received >= menge - menge::DECIMAL(19, 3) * coalesce(untto, 0) * 0.01, NULL) AS in_full,
    on_time AND in_full AS otif,
    if(
        elikz = 'X' AND invoiced_quantity IS NOT NULL,
        in_full AND received <= menge + menge::DECIMAL(19, 3) * coalesce(uebto, 0) * 0.01 AND invoiced_quantity = menge,
        NULL
    ) AS invoice_accurate
FROM purchase_totals
WHERE bsart IN ('NB', 'ENB') AND pstyp <> '2'
