-- uses: order_items
SELECT vbeln, posnr, menge AS ordered, delivered, billed, all_punctual AS on_time,
    (delivered = menge) IS TRUE AS in_full, on_time AND in_full AS otif,
    100 * bmeng::DOUBLE / nullif(menge, 0) AS fill_rate, (menge > bmeng) IS TRUE AS is_backorder,
    (menge = delivered AND menge = billed) IS NOT TRUE AS is_open, vbtyp = 'H' AS is_return,
    (abgru <> '') IS TRUE AS is_canceled, (lifsk <> '') IS TRUE AS is_blocked, last_podat - erdat AS cycle_days
FROM order_items
