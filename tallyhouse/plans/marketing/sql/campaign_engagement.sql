-- uses: latest_pulls, ad_action_totals
WITH days AS (
    SELECT platform, campaign_id, report_date, currency, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost), 0) AS cost,
        sum(post_engagements)::BIGINT AS post_engagements, sum(video_views)::BIGINT AS video_views,
        sum(link_clicks)::BIGINT AS link_clicks, if(platform = 'video', 0, NULL) AS undefined
    FROM latest_pulls
    JOIN ad_action_totals USING (record_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (undefined),
    coalesce(100 * post_engagements / nullif(impressions, 0), undefined) AS engagement_rate,
    coalesce(100 * video_views / nullif(impressions, 0), undefined) AS view_rate,
    coalesce(100 * link_clicks / nullif(impressions, 0), undefined) AS link_click_rate,
    coalesce(cost::DOUBLE / nullif(post_engagements, 0), undefined) AS cost_per_engagement,
    coalesce(cost::DOUBLE / nullif(video_views, 0), undefined) AS cost_per_view,
    coalesce(cost::DOUBLE / nullif(link_clicks, 0), undefined) AS cost_per_link_click
FROM days
