-- uses: sales_items, order_pricing
WITH holders AS (
    SELECT vbeln, posnr, p.parvw, first(p.kunnr ORDER BY (p.posnr = posnr) IS TRUE DESC, p.kunnr DESC) AS holder
    FROM (SELECT vbeln, posnr, unnest(partners) AS p FROM sales_items)
    WHERE coalesce(p.posnr, '000000') IN ('000000', posnr) AND p.kunnr IS NOT NULL
    GROUP BY ALL
)
SELECT vbeln, posnr, vbtyp, vkorg, matnr, erdat, menge, i.waerk, netpr * factor AS net_price, item_value AS net_value,
    list_price, adjusted_price, discount, intercompany_price,
    max(holder) FILTER (parvw = 'AG') AS sold_to, max(holder) FILTER (parvw = 'WE') AS ship_to,
    max(holder) FILTER (parvw = 'RE') AS bill_to, max(holder) FILTER (parvw = 'RG') AS payer
FROM sales_items i
LEFT JOIN order_pricing USING (vbeln, posnr)
LEFT JOIN holders USING (vbeln, posnr)
WHERE vbtyp IN ('C', 'H')
GROUP BY ALL
