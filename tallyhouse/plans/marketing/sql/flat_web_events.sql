-- Web events with their date and their first parameter of each wanted name.
SELECT *, strptime(event_date, '%Y%m%d')::DATE AS report_date, traffic_source.medium, geo.country,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
    [p.value.string_value FOR p IN event_params IF p.key = 'campaign'][1] AS campaign,
    [p.value.string_value FOR p IN event_params IF p.key = 'gclid'][1] AS gclid,
    [p.value.string_value FOR p IN event_params IF p.key = 'currency'][1] AS currency,
    [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
    [p.value.int_value FOR p IN event_params IF p.key = 'percent_scrolled'][1] AS percent_scrolled,
    [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'][1] AS engagement_time_msec,
    [p.value.int_value FOR p IN event_params IF p.key = 'campaign_id'][1] AS campaign_id
FROM web_events
