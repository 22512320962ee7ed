-- uses: rated_items
WITH types AS (
    SELECT erdat AS order_date, vkorg, kunnr, vbtyp, mtart, count(*) AS item_count,
        list(vbeln) AS documents, list(if(lifsk <> '', vbeln, NULL)) AS blocked,
        [
            {'currency': 'EUR', 'amount': coalesce(sum(round(item_value * to_eur, 2)), 0),
                'incomplete': count(to_eur) < count(*)},
            {'currency': 'USD', 'amount': coalesce(sum(round(item_value * to_usd, 2)), 0),
                'incomplete': count(to_usd) < count(*)}
        ] AS amounts
    FROM rated_items
    WHERE vbtyp IN ('C', 'H')
    GROUP BY erdat, vkorg, kunnr, vbtyp, mtart
)
SELECT order_date, vkorg, kunnr, vbtyp, list_unique(flatten(list(documents))) AS order_count,
    list_unique(flatten(list(blocked))) AS blocked_count,
    list(struct_pack(mtart, item_count, amounts) ORDER BY mtart) AS order_lines
FROM types
GROUP BY ALL
