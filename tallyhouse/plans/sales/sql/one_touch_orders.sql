-- uses: order_items, sales_items
WITH changed AS (
    SELECT vbeln, posnr
    FROM (SELECT DISTINCT vbeln, posnr, recordstamp, operation_flag FROM sales_doc_log)
    GROUP BY ALL
    HAVING count(*) > 1
), changed_deliveries AS (
    SELECT vgbel AS vbeln, vgpos AS posnr
    FROM sales_items SEMI JOIN changed USING (vbeln, posnr)
    WHERE vbtyp IN ('J', 'T')
)
SELECT vbeln, posnr, menge AS quantity, deliveries, invoices
FROM order_items
ANTI JOIN changed USING (vbeln, posnr)
ANTI JOIN changed_deliveries USING (vbeln, posnr)
WHERE deliveries > 0 AND invoices > 0 AND menge = billed
