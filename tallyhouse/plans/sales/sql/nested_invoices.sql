-- uses: sales_items
WITH lines AS (
    SELECT i.vbeln, i.erdat, i.posnr, i.matnr, i.item_value AS net, coalesce(i.mwsbp * i.factor, 0) AS tax,
        o.vbeln AS order_doc, o.erdat AS order_date
    FROM sales_items i
    LEFT JOIN sales_items o ON o.vbeln = i.aubel AND o.posnr = i.aupos AND o.vbtyp IN ('C', 'H')
    WHERE i.vbtyp = 'M'
)
SELECT vbeln, max(erdat) AS invoice_date, count(*) AS line_count, coalesce(sum(net), 0) AS net_total,
    sum(tax) AS tax_total, net_total + tax_total AS gross_total,
    list(struct_pack(posnr, matnr, net, tax, order_doc, order_date) ORDER BY posnr) AS invoice_lines
FROM lines
GROUP BY vbeln
