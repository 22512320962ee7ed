-- uses: order_items
SELECT grain, grain_key, count(*) AS item_count, coalesce(sum(menge), 0) AS ordered,
    sum(delivered) AS delivered, sum(billed) AS billed,
    ordered - sum(delivered) AS pending_delivery, sum(delivered - billed) AS pending_billing
FROM (
    SELECT *, unnest(['material', 'order', 'sales_org']) AS grain, unnest([matnr, vbeln, vkorg]) AS grain_key
    FROM order_items
    WHERE vbtyp = 'C'
)
GROUP BY grain, grain_key
