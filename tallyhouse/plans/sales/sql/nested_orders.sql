-- uses: order_items
WITH lines AS (
    SELECT vbeln, posnr, matnr, lifsk, item_value AS amount, (abgru <> '') IS TRUE AS is_canceled,
        (menge > bmeng) IS TRUE AS is_backordered, if(delivered >= menge, last_podat, NULL) AS fulfilled_on,
        CASE WHEN fulfilled_on <= lfdat THEN true WHEN lfdat > '2025-07-01' THEN NULL ELSE false END AS on_time
    FROM order_items
)
SELECT vbeln, count(*) AS line_count, count(*) FILTER (on_time) AS lines_on_time,
    coalesce(sum(amount), 0) AS total_amount, bool_or(lifsk <> '') IS TRUE AS has_hold,
    bool_or(is_backordered) AS has_backorder, bool_or(is_canceled) AS has_canceled,
    if(bool_and(fulfilled_on IS NOT NULL), max(fulfilled_on), NULL) AS fulfilled_date,
    list(struct_pack(posnr, matnr, amount, is_canceled, is_backordered, fulfilled_on, on_time) ORDER BY posnr)
        AS order_lines
FROM lines
GROUP BY vbeln
