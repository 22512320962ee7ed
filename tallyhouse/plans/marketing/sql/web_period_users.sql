-- uses: flat_web_events
SELECT grain,
    if(grain = 'week', report_date - dayofweek(report_date)::INT, date_trunc('month', report_date)::DATE)
        AS period_start,
    property_id, medium, country, count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'page_view') AS viewers,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'view_item') AS item_viewers,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'add_to_cart') AS cart_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'begin_checkout') AS checkout_users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers
FROM flat_web_events, (VALUES ('week'), ('month')) grains(grain)
GROUP BY ALL
