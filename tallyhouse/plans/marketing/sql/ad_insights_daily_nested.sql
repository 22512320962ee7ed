-- uses: latest_pulls
WITH ads AS (
    SELECT unnest(['campaign', 'adgroup', 'ad']) AS grain, platform,
        unnest([campaign_id, adgroup_id, object_id]) AS entity_id, report_date, country, placement,
        coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(cost, 0) AS cost
    FROM latest_pulls
    WHERE report = 'ad'
), countries AS (
    SELECT grain, platform, entity_id, report_date, coalesce(country, 'UNKNOWN') AS label,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
    FROM ads GROUP BY ALL
), placements AS (
    SELECT grain, platform, entity_id, report_date, coalesce(placement, 'UNKNOWN') AS label,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost) AS cost
    FROM ads GROUP BY ALL
)
FROM (
    SELECT grain, platform, entity_id, report_date, sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks, sum(cost) AS cost,
        list(struct_pack(label, impressions, clicks, cost) ORDER BY label) AS by_country
    FROM countries GROUP BY ALL
)
JOIN (
    SELECT grain, platform, entity_id, report_date,
        list(struct_pack(label, impressions, clicks, cost) ORDER BY label) AS by_placement
    FROM placements GROUP BY ALL
) USING (grain, platform, entity_id, report_date)
