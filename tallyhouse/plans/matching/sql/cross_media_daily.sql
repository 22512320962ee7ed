-- uses: latest_pulls, matcher_entries, products, day_rates
SELECT platform, campaign_id, report_date, country, currency, max(campaign_name) AS campaign_name, category_id,
    full_path AS product_path, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost), 0) AS cost,
    coalesce(sum(cost), 0)::DOUBLE * max(to_usd) AS cost_usd
FROM latest_pulls
JOIN matcher_entries ON is_current AND campaign_ref = platform || '::' || campaign_id
LEFT JOIN products ON node = category_id
LEFT JOIN day_rates ON fcurr = currency AND rate_date = report_date
WHERE report = 'ad'
GROUP BY ALL
