-- uses: latest_pulls, sheet_mappings, sales_items, products, day_rates
WITH effort AS (
    SELECT report_date AS on_day, node, country, impressions, clicks, cost::DOUBLE * to_usd AS cost, NULL AS sales
    FROM latest_pulls
    JOIN sheet_mappings USING (adgroup_id)
    LEFT JOIN day_rates ON fcurr = currency AND rate_date = report_date
    WHERE report = 'ad' AND edition = 1 AND sign = 'Positive'
    UNION ALL
    SELECT erdat, prdha, land1, NULL, NULL, NULL, item_value::DOUBLE * to_usd
    FROM sales_items
    JOIN material_master USING (matnr)
    LEFT JOIN business_partners ON partner_id = kunnr
    LEFT JOIN day_rates ON fcurr = waerk AND rate_date IS NOT DISTINCT FROM erdat
    WHERE vbtyp = 'C' AND coalesce(abgru, '') = '' AND erdat IS NOT NULL
)
SELECT on_day - dayofweek(on_day)::INT AS week_start, node, country, full_path AS product_path,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0) AS cost_usd, coalesce(sum(sales), 0) AS sales_usd
FROM effort
JOIN products USING (node)
GROUP BY ALL
