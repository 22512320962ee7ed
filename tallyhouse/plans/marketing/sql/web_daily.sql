-- uses: flat_web_events
SELECT property_id, report_date, page_location, medium, country,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'view_item') AS item_views,
    count(*) FILTER (event_name = 'add_to_cart') AS carts,
    count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'page_view') AS viewers,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'click') AS clickers,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'user_engagement') AS engaged,
    coalesce(sum(engagement_time_msec) FILTER (event_name = 'user_engagement'), 0)::BIGINT AS engagement_msec,
    coalesce(sum(ecommerce.total_item_quantity), 0)::BIGINT AS items_sold,
    coalesce(sum(ecommerce.purchase_revenue), 0) AS revenue,
    revenue / nullif(purchases, 0) AS order_value, revenue / nullif(items_sold, 0) AS item_price,
    purchases / nullif(buyers, 0) AS purchases_per_buyer, clickers / nullif(viewers, 0) AS click_rate,
    engagement_msec / nullif(engaged, 0) / 1000 AS seconds_on_page
FROM flat_web_events
GROUP BY property_id, report_date, page_location, medium, country
