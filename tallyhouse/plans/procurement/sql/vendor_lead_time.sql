-- uses: vendor_performance
SELECT lifnr, count(cycle_days) AS delivered_items, round(avg(10 * cycle_days))::DECIMAL(9, 0) * 0.1 AS lead_days,
    name1 AS vendor_name, land1 AS country
FROM vendor_performance
LEFT JOIN business_partners ON partner_id = lifnr
GROUP BY ALL
