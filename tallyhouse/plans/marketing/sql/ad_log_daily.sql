-- uses: ad_events, csv_records
WITH campaigns AS (
    SELECT try_cast(field['Campaign ID'] AS BIGINT) AS campaign_id,
        first(field['Campaign'] ORDER BY delivery DESC) AS campaign_name
    FROM csv_records
    WHERE feed = 'ad_campaign' AND list_has_all(header, ['Campaign ID', 'Campaign'])
    GROUP BY ALL
)
SELECT event_time::DATE AS report_date, campaign_id, ad_id, device, country, campaign_name,
    coalesce(sum(viewable) FILTER (event_type = 'VIEW'), 0)::BIGINT AS viewable,
    coalesce(sum(eligible) FILTER (event_type = 'VIEW'), 0)::BIGINT AS billable,
    count(*) FILTER (event_type = 'CLICK') AS clicks,
    count(*) FILTER (event_type = 'CONVERSION' AND sub_type = 'POSTCLICK') AS post_click,
    count(*) FILTER (event_type = 'CONVERSION' AND sub_type = 'POSTVIEW') AS post_view,
    coalesce(sum(media_cost * 0.000000001), 0) AS media_cost
FROM ad_events
JOIN campaigns USING (campaign_id)
GROUP BY ALL
