-- uses: latest_pulls, adgroup_criteria
SELECT p.platform, p.adgroup_id, criterion_id, report_date, text AS keyword, status AS keyword_status,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost_micros * 0.000001), 0) AS cost
FROM latest_pulls p
JOIN (SELECT DISTINCT ON (platform, adgroup_id, criterion_id) * FROM adgroup_criteria ORDER BY place) c
    ON c.platform = p.platform AND c.adgroup_id = p.adgroup_id AND criterion_id = object_id
WHERE report = 'criterion' AND type = 'KEYWORD'
GROUP BY ALL
