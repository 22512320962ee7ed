-- uses: movements, booked_lines
SELECT h.*, lifnr, matnr
FROM (
    SELECT 'receipt' AS event_type, mblnr AS document, zeile AS document_line, ebeln, ebelp, bukrs, budat, quantity,
        amount, waers AS currency, bwart
    FROM movements WHERE bwart IN ('101', '102', '122', '161')
    UNION ALL
    SELECT 'invoice', belnr, buzei, ebeln, ebelp, bukrs, budat, if(shkzg = 'H', -menge, menge), amount, hwaer, NULL
    FROM booked_lines WHERE blart IN ('RE', 'KG')
) h
JOIN purchase_items USING (ebeln, ebelp)
