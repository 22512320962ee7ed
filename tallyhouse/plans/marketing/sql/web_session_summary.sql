-- uses: flat_web_events
WITH visits AS (
    SELECT property_id, report_date, traffic_source.name AS source_name, medium, traffic_source.source AS source_site,
        user_pseudo_id, ga_session_id, (max(event_timestamp) - min(event_timestamp)) // 1000000 AS seconds,
        count(*) FILTER (event_name = 'page_view') AS views
    FROM flat_web_events
    GROUP BY ALL
)
SELECT property_id, report_date, source_name, medium, source_site, count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS users, sum(seconds)::BIGINT AS total_seconds, sum(views)::BIGINT AS page_views,
    avg(seconds) AS mean_seconds, avg(views) AS views_per_session
FROM visits
GROUP BY ALL
