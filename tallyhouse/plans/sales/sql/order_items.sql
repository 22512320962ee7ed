-- uses: sales_items
-- Order items with the totals of their deliveries and invoices.
SELECT o.*, coalesce(d.quantity, 0) AS delivered, coalesce(i.quantity, 0) AS billed, deliveries, invoices, last_podat,
    coalesce(all_punctual, false) AS all_punctual
FROM sales_items o
LEFT JOIN (
    SELECT vgbel AS vbeln, vgpos AS posnr, sum(menge) AS quantity, count(*) AS deliveries, max(podat) AS last_podat,
        bool_and((podat <= lfdat) IS TRUE) AS all_punctual
    FROM sales_items WHERE vbtyp IN ('J', 'T') GROUP BY vgbel, vgpos
) d USING (vbeln, posnr)
LEFT JOIN (
    SELECT aubel AS vbeln, aupos AS posnr, sum(menge) AS quantity, count(*) AS invoices
    FROM sales_items WHERE vbtyp IN ('M', 'O') GROUP BY aubel, aupos
) i USING (vbeln, posnr)
WHERE vbtyp IN ('C', 'H')
