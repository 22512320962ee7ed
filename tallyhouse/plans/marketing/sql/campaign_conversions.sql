-- uses: latest_pulls
WITH days AS (
    SELECT platform, campaign_id, report_date, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost), 0) AS cost
    FROM latest_pulls
    WHERE report = 'ad' AND campaign_id IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT DISTINCT ON (platform, campaign_id, report_date) *
    FROM ad_outcomes WHERE grain = 'campaign' ORDER BY recordstamp DESC, outcome_id DESC
), figures AS (
    SELECT days.*, coalesce(o.reach, 0) AS reach,
        coalesce(list_sum([w.views FOR w IN watched IF w.progress = 95]), 0)::BIGINT AS completed_views,
        coalesce(list_sum([c.quantity FOR c IN o.conversions]), 0)::BIGINT AS conversions,
        coalesce(list_sum([c.quantity * c.unit_cost FOR c IN o.conversions]), 0) AS conversion_cost,
        if(platform = 'video', 0, NULL) AS undefined
    FROM days
    LEFT JOIN outcomes o USING (platform, campaign_id, report_date)
)
SELECT * EXCLUDE (undefined),
    coalesce(impressions / nullif(reach, 0), undefined) AS frequency,
    coalesce(100 * completed_views / nullif(impressions, 0), undefined) AS view_through_rate,
    coalesce(100 * conversions / nullif(clicks, 0), undefined) AS conversion_rate,
    coalesce(conversion_cost::DOUBLE / nullif(conversions, 0), undefined) AS cost_per_conversion,
    coalesce(1000 * cost::DOUBLE / nullif(reach, 0), undefined) AS cost_per_thousand_reached
FROM figures
