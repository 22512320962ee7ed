-- uses: flat_web_events
-- What the recommendations are fitted to.
WITH views AS (
    SELECT property_id, user_pseudo_id, ga_session_id, v.event_timestamp, v.page_location,
        min(later.event_timestamp) AS ended
    FROM flat_web_events v
    JOIN flat_web_events later USING (property_id, user_pseudo_id, ga_session_id)
    WHERE v.event_name = 'view_item' AND v.page_location IS NOT NULL AND later.event_timestamp > v.event_timestamp
    GROUP BY ALL
)
SELECT user_pseudo_id, page_location, sum(ended - event_timestamp)::BIGINT AS micros FROM views GROUP BY ALL
