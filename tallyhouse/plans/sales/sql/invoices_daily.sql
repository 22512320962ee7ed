-- uses: rated_items
SELECT erdat AS invoice_date, kunnr, vbtyp, mtart, count(*) AS line_count,
    [
        {'currency': 'EUR', 'net': coalesce(sum(round(item_value * to_eur, 2)), 0),
            'tax': coalesce(sum(round(item_tax * to_eur, 2)), 0), 'incomplete': count(to_eur) < count(*)},
        {'currency': 'USD', 'net': coalesce(sum(round(item_value * to_usd, 2)), 0),
            'tax': coalesce(sum(round(item_tax * to_usd, 2)), 0), 'incomplete': count(to_usd) < count(*)}
    ] AS amounts
FROM rated_items
WHERE vbtyp IN ('M', 'O')
GROUP BY erdat, kunnr, vbtyp, mtart
