-- uses: sales_items
WITH roles AS (
    SELECT vbeln, coalesce(p.posnr, '000000') AS posnr,
        max(p.kunnr) FILTER (p.parvw = 'AG') AS sold_to, max(p.kunnr) FILTER (p.parvw = 'WE') AS ship_to,
        max(p.kunnr) FILTER (p.parvw = 'RE') AS bill_to, max(p.kunnr) FILTER (p.parvw = 'RG') AS payer
    FROM (SELECT vbeln, unnest(partners) AS p FROM sales_items WHERE vbtyp IN ('C', 'H'))
    GROUP BY ALL
)
SELECT *,
    (SELECT name1 FROM business_partners WHERE partner_id = sold_to) AS sold_to_name,
    (SELECT name1 FROM business_partners WHERE partner_id = ship_to) AS ship_to_name,
    (SELECT name1 FROM business_partners WHERE partner_id = bill_to) AS bill_to_name,
    (SELECT name1 FROM business_partners WHERE partner_id = payer) AS payer_name
FROM roles
