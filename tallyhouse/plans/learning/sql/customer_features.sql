-- uses: sales_items
-- What the customer segments are fitted to.
SELECT kunnr, spras, land1, count(*) AS order_count, avg(items) AS items_per_order, avg(mean_value) AS mean_item_value
FROM (
    SELECT kunnr, vbeln, count(*) AS items, avg(item_value) AS mean_value
    FROM sales_items
    WHERE vbtyp IN ('C', 'H') AND item_value IS NOT NULL
    GROUP BY ALL
)
JOIN business_partners ON partner_id = kunnr
GROUP BY ALL
