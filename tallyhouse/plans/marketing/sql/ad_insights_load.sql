-- uses: ad_pulls
SELECT platform, object_id AS ad_id, report_date, coalesce(country, 'UNKNOWN') AS country,
    coalesce(placement, 'UNKNOWN') AS placement, campaign_id, campaign_name, currency, impressions, clicks, cost,
    recordstamp
FROM ad_pulls
WHERE report = 'ad'
QUALIFY row_number() OVER (
    PARTITION BY platform, object_id, report_date, coalesce(country, 'UNKNOWN'), coalesce(placement, 'UNKNOWN')
    ORDER BY recordstamp DESC, record_id DESC
) = 1
