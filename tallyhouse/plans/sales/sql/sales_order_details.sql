-- uses: order_items, day_rates
SELECT vbeln, posnr, vbtyp, name1 AS customer_name, item_value AS net_value, (item_value * to_eur)::DOUBLE AS value_eur,
    delivered, billed, menge - least(menge, delivered) AS open_quantity,
    CASE WHEN abgru <> '' THEN 'Canceled' WHEN menge = delivered AND menge = billed THEN 'Closed'
        ELSE 'Open' END AS order_status,
    CASE gbsta WHEN 'A' THEN 'Not yet Processed' WHEN 'B' THEN 'Partially Processed'
        WHEN 'C' THEN 'Completely Processed' ELSE 'Not relevant' END AS processing
FROM order_items
LEFT JOIN business_partners ON partner_id = kunnr
LEFT JOIN day_rates ON fcurr = waerk AND rate_date IS NOT DISTINCT FROM erdat
