-- uses: latest_pulls
WITH parsed AS (
    SELECT record_id, coalesce([
        {'action_type': a ->> 'action_type', 'action_reaction': a ->> 'action_reaction',
            'amount': try_cast(a ->> 'value' AS BIGINT), 'click_7d': try_cast(a ->> '7d_click' AS BIGINT)}
        FOR a IN json_extract(body, '$.actions[*]')
    ], []) AS actions
    FROM latest_pulls
    WHERE report = 'ad'
)
SELECT *,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'post_engagement']), 0) AS post_engagements,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'link_click']), 0) AS link_clicks,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'post']), 0) AS post_shares,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'comment']), 0) AS post_comments,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'video_view']), 0) AS video_views,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'like']), 0) AS page_likes,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_type = 'post_reaction' AND a.action_reaction IS NULL]), 0)
        AS post_reactions,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_reaction = 'like']), 0) AS likes,
    coalesce(list_sum([a.amount FOR a IN actions IF a.action_reaction = 'love']), 0) AS loves
FROM parsed
