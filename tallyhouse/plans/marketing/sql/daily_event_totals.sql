-- uses: flat_web_events
-- What the stream of web events adds up to.
SELECT property_id, report_date, event_name, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS users,
    coalesce(sum(ecommerce.purchase_revenue), 0) AS revenue, make_timestamp(max(event_timestamp)) AS last_event
FROM flat_web_events
GROUP BY ALL
