-- uses: sales_items
SELECT i.vbeln AS invoice_doc, i.posnr AS invoice_item, d.vbeln AS delivery_doc, d.posnr AS delivery_item,
    o.vbeln AS order_doc, o.posnr AS order_item, o.menge AS ordered, d.menge AS delivered, i.menge AS billed,
    i.item_value AS invoice_value, o.gbsta AS order_state
FROM sales_items i
JOIN sales_items d ON d.vbeln = i.vgbel AND d.posnr = i.vgpos AND d.vbtyp IN ('J', 'T')
JOIN sales_items o ON o.vbeln = d.vgbel AND o.posnr = d.vgpos AND o.vbtyp = 'C'
WHERE i.vbtyp = 'M'
