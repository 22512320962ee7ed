SELECT matnr, werks, lgort, stock_type, sum(quantity) AS quantity, meins
FROM (
    SELECT matnr, meins, s.werks, s.lgort,
        unnest(['unrestricted', 'inspection', 'blocked', 'returns', 'transfer']) AS stock_type,
        unnest([s.labst, s.insme, s.speme, s.retme, s.umlme]) AS quantity
    FROM (SELECT matnr, meins, unnest(stocks) AS s FROM material_master)
)
WHERE quantity IS NOT NULL
GROUP BY ALL
