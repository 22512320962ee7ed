-- uses: latest_pulls
WITH totals AS (
    SELECT platform, adgroup_id, report_date, country, coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost), 0) AS cost
    FROM latest_pulls WHERE report = 'ad' GROUP BY ALL
), reached AS (
    SELECT t.*, max(try_cast(body ->> '$.metrics.reach' AS BIGINT)) AS reach,
        if(t.platform = 'video', 0, NULL) AS undefined
    FROM totals t
    JOIN latest_pulls r ON report = 'reach' AND r.platform = t.platform AND object_id = t.adgroup_id
        AND r.report_date = t.report_date AND r.country IS NOT DISTINCT FROM t.country
    GROUP BY ALL
)
SELECT * EXCLUDE (undefined),
    coalesce(100 * clicks / nullif(impressions, 0), undefined) AS click_through_rate,
    coalesce(cost::DOUBLE / nullif(clicks, 0), undefined) AS cost_per_click,
    coalesce(1000 * cost::DOUBLE / nullif(impressions, 0), undefined) AS cost_per_thousand,
    coalesce(impressions / nullif(reach, 0), undefined) AS frequency
FROM reached
