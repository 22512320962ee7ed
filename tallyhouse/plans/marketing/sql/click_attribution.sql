-- uses: ad_events
SELECT c.event_time::DATE AS report_date, c.campaign_id, c.ad_id, c.country, count(*) AS clicks,
    coalesce(sum(v.viewable), 0)::BIGINT AS viewable, coalesce(sum(c.media_cost * 0.000000001), 0) AS click_cost,
    coalesce(100 * count(*) / nullif(sum(v.viewable), 0), 0) AS click_through_rate
FROM ad_events c
JOIN ad_events v USING (impression_id)
WHERE c.event_type = 'CLICK' AND v.event_type = 'VIEW'
GROUP BY ALL
