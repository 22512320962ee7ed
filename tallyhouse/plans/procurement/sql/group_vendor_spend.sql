-- uses: purchase_totals, booked_lines, material_prices, day_rates
WITH items AS (
    SELECT lifnr, bedat, spend, abs(stored - netpr) * factor * menge AS variance, target_currency,
        if(target_currency = 'EUR', to_eur, to_usd) AS rate,
        (SELECT count(*) FROM booked_lines l WHERE l.ebeln = p.ebeln AND l.ebelp = p.ebelp AND blart IN ('RE', 'KG'))
            AS lines
    FROM purchase_totals p
    ASOF LEFT JOIN material_prices m ON m.matnr = p.matnr AND m.werks = p.werks AND bedat >= m.month_start
    LEFT JOIN day_rates ON fcurr = waers AND rate_date = bedat
    CROSS JOIN (VALUES ('EUR'), ('USD')) targets(target_currency)
    WHERE bsart IN ('NB', 'ENB') AND pstyp <> '2'
)
SELECT lifnr, date_trunc('month', bedat)::DATE AS month_start, target_currency, name1 AS vendor_name, land1 AS country,
    count(*) AS item_count, sum(lines)::BIGINT AS invoice_lines, coalesce(sum(spend::DOUBLE * rate), 0) AS spend,
    coalesce(sum(variance::DOUBLE * rate), 0) AS price_variance, count(rate) < count(*) AS incomplete
FROM items
LEFT JOIN business_partners ON partner_id = lifnr
GROUP BY ALL
