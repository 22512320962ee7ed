-- uses: latest_pulls
WITH names AS (
    SELECT DISTINCT platform, campaign_id, unnest([1, 2, 3]) AS part,
        unnest([campaign_name, body ->> '$.ad_group.name', body ->> '$.ad.name']) AS name
    FROM latest_pulls
    WHERE report = 'ad' AND campaign_id IS NOT NULL
)
SELECT platform, campaign_id, coalesce(string_agg(nullif(name, ''), ' ' ORDER BY part, name), '') AS campaign_text
FROM names
GROUP BY ALL
