-- uses: sales_items
SELECT d.vbeln, d.posnr, d.vbtyp = 'T' AS is_return, if(is_return, -d.menge, d.menge) AS quantity,
    if(is_return, -d.item_value, d.item_value) AS net_value, d.lfdat - d.podat AS delay_days, o.lfdat AS requested,
    CASE WHEN d.erdat <= o.lfdat THEN true WHEN o.lfdat > '2025-07-01' THEN NULL ELSE false END AS shipped_on_time,
    CASE WHEN d.podat <= d.lfdat THEN true WHEN d.lfdat > '2025-07-01' THEN NULL ELSE false END AS delivered_on_time
FROM sales_items d
LEFT JOIN sales_items o ON o.vbeln = d.vgbel AND o.posnr = d.vgpos AND o.vbtyp IN ('C', 'H')
WHERE d.vbtyp IN ('J', 'T')
