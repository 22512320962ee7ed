-- uses: csv_records
SELECT try_cast(regexp_extract(file_name, 'account(\d+)', 1) AS BIGINT) AS account_id,
    field['Event Type'] AS event_type,
    try_cast(field['Campaign ID'] AS BIGINT) AS campaign_id, try_cast(field['Ad ID'] AS BIGINT) AS ad_id,
    field['Impression ID'] AS impression_id, make_timestamp(try_cast(field['Event Time'] AS BIGINT)) AS event_time,
    field['Event Sub-Type'] AS sub_type, field['Country Code'] AS country, field['URL'] AS url,
    try_cast(field['Media Cost'] AS BIGINT) AS media_cost, file_name, field['Device Type'] AS device,
    try_cast(field['Viewable Impressions'] AS BIGINT) AS viewable,
    try_cast(field['Eligible Impressions'] AS BIGINT) AS eligible
FROM csv_records
WHERE feed = 'ad_log'
    AND list_has_all(header, [
        'Event Time', 'Event Type', 'Event Sub-Type', 'Impression ID', 'Campaign ID', 'Ad ID', 'Country Code',
        'Device Type', 'URL', 'Viewable Impressions', 'Eligible Impressions', 'Media Cost'
    ])
    AND account_id || event_type || campaign_id || ad_id || impression_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, event_type, campaign_id, ad_id, impression_id
    ORDER BY event_time DESC NULLS LAST, delivery DESC
) = 1
