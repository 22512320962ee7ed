-- uses: sales_items, day_rates
-- Sales items with their rates, and with '-1' for missing dimension values.
SELECT vbeln, vbtyp, erdat, coalesce(vkorg, '-1') AS vkorg, coalesce(kunnr, '-1') AS kunnr,
    coalesce(mtart, '-1') AS mtart, lifsk, item_value, (mwsbp * factor)::DECIMAL(20, 6) AS item_tax, to_eur, to_usd
FROM sales_items
LEFT JOIN material_master USING (matnr)
LEFT JOIN day_rates ON fcurr = waerk AND rate_date IS NOT DISTINCT FROM erdat
