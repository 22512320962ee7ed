-- uses: order_to_cash, sales_items
SELECT vkorg, count(DISTINCT vbeln) AS order_count, count(*) AS item_count,
    100 * avg(on_time::INT) AS on_time_percent, 100 * avg(in_full::INT) AS in_full_percent,
    100 * avg(otif::INT) AS otif_percent, 100 * avg(is_backorder::INT) AS backorder_percent,
    100 * avg(is_open::INT) AS open_percent, 100 * avg(is_return::INT) AS return_percent,
    100 * avg(is_canceled::INT) AS canceled_percent, 100 * avg(is_blocked::INT) AS blocked_percent,
    avg(cycle_days) AS mean_cycle_days
FROM order_to_cash
JOIN sales_items USING (vbeln, posnr)
GROUP BY vkorg
