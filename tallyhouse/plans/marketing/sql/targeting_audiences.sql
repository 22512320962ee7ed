-- uses: latest_settings
WITH subtypes AS (
    SELECT platform, map(list(object_id), list(
        CASE WHEN (body ->> 'lookalike_spec') IS NULL AND (body ->> 'subtype') IN ('CUSTOM', 'ENGAGEMENT') THEN 'CUSTOM'
            WHEN (body ->> 'lookalike_spec') IS NOT NULL AND (body ->> 'subtype') = 'LOOKALIKE' THEN 'LOOKALIKE' END
    )) AS subtype_of
    FROM latest_settings WHERE report = 'audience' GROUP BY platform
), lists AS (
    SELECT platform, object_id AS adgroup_id, list_concat(
        [
            {'audience_id': try_cast(e ->> 'id' AS BIGINT), 'audience_name': e ->> 'name', 'subtype': 'INTERESTS'}
            FOR e IN json_extract(coalesce(body, '{}'), '$.targeting.flexible_spec[*].interests[*]')
        ],
        [
            {'audience_id': try_cast(e ->> 'id' AS BIGINT), 'audience_name': e ->> 'name',
                'subtype': subtype_of[try_cast(e ->> 'id' AS BIGINT)]}
            FOR e IN json_extract(coalesce(body, '{}'), '$.targeting.custom_audiences[*]')
        ]
    ) AS audiences
    FROM latest_settings
    LEFT JOIN subtypes USING (platform)
    WHERE report = 'adgroup'
)
SELECT platform, adgroup_id, len(audiences) AS audience_count, audiences FROM lists
