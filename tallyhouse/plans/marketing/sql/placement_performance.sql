-- uses: latest_pulls, ad_action_totals, targeting_audiences
WITH days AS (
    SELECT platform, adgroup_id, placement, report_date, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(cost), 0) AS cost, sum(post_engagements)::BIGINT AS post_engagements,
        sum(link_clicks)::BIGINT AS link_clicks, if(platform = 'video', 0, NULL) AS undefined
    FROM latest_pulls
    JOIN ad_action_totals USING (record_id)
    WHERE adgroup_id IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT DISTINCT ON (platform, adgroup_id, placement, report_date) *
    FROM ad_outcomes WHERE grain = 'placement' ORDER BY recordstamp DESC, outcome_id DESC
), figures AS (
    SELECT d.platform, d.adgroup_id, d.placement, d.report_date,
        coalesce(array_to_string(list_sort(list_distinct([a.audience_name FOR a IN audiences])), ' | '), '')
            AS audience_names,
        impressions, cost, post_engagements, link_clicks, coalesce(o.reach, 0) AS reach,
        coalesce(list_sum([w.views FOR w IN watched IF w.progress = 95]), 0)::BIGINT AS completed_views, undefined
    FROM days d
    LEFT JOIN outcomes o ON o.platform = d.platform AND o.adgroup_id = d.adgroup_id AND o.report_date = d.report_date
        AND o.placement IS NOT DISTINCT FROM d.placement
    LEFT JOIN targeting_audiences t ON t.platform = d.platform AND t.adgroup_id = d.adgroup_id
)
SELECT * EXCLUDE (undefined),
    coalesce(impressions / nullif(reach, 0), undefined) AS frequency,
    coalesce(100 * completed_views / nullif(impressions, 0), undefined) AS view_through_rate,
    coalesce(100 * link_clicks / nullif(impressions, 0), undefined) AS link_click_rate,
    coalesce(100 * post_engagements / nullif(reach, 0), undefined) AS engagement_rate,
    coalesce(cost::DOUBLE / nullif(completed_views, 0), undefined) AS cost_per_completed_view,
    coalesce(cost::DOUBLE / nullif(post_engagements, 0), undefined) AS cost_per_engagement,
    coalesce(1000 * cost::DOUBLE / nullif(impressions, 0), undefined) AS cost_per_thousand,
    coalesce(1000 * cost::DOUBLE / nullif(reach, 0), undefined) AS cost_per_thousand_reached
FROM figures
