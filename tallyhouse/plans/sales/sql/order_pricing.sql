-- uses: sales_items
SELECT vbeln, posnr, waerk,
    sum(amount) FILTER (active AND c.koaid = 'B' AND c.krech = 'C') AS list_price,
    sum(amount) FILTER (c.koaid = 'B' AND c.krech = 'C' AND c.kschl = 'PB00') AS adjusted_price,
    sum(amount) FILTER (active AND c.koaid = 'A') AS discount,
    sum(amount) FILTER (active AND c.koaid = 'B' AND c.kfkiv = 'X') AS intercompany_price
FROM (
    SELECT *, c.kwert * factor AS amount, coalesce(c.kinak, '') = '' AS active
    FROM (SELECT vbeln, posnr, waerk, factor, unnest(conditions) AS c FROM sales_items WHERE vbtyp IN ('C', 'H'))
)
GROUP BY ALL
