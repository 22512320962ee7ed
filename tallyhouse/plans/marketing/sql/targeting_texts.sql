-- uses: latest_pulls, adgroup_criteria
WITH targeted AS (
    SELECT platform, adgroup_id, true AS is_targeted
    FROM (
        SELECT *, EXISTS (
            FROM adgroup_criteria c
            WHERE c.platform = p.platform AND c.adgroup_id = p.adgroup_id AND criterion_id = object_id
                AND type = 'AUDIENCE'
        ) AS is_audience
        FROM latest_pulls p
        WHERE report = 'criterion'
    )
    GROUP BY ALL
    HAVING sum(impressions) > 0 AND sum(impressions) = sum(impressions) FILTER (is_audience)
)
SELECT platform, adgroup_id, negative, is_targeted IS TRUE AS audience_targeted, count(*) AS criteria_count,
    string_agg(replace(trim(text, '/'), '/', ', '), '. ' ORDER BY type DESC, place) AS group_text
FROM adgroup_criteria
LEFT JOIN targeted USING (platform, adgroup_id)
WHERE status = 'ENABLED' AND text IS NOT NULL AND negative IS NOT NULL
    AND (type = 'KEYWORD' OR (type = 'AUDIENCE' AND is_targeted))
GROUP BY ALL
