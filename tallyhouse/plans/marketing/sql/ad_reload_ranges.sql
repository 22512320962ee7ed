SELECT platform, campaign_id, max(report_date) AS last_report, (max(recordstamp) AT TIME ZONE 'UTC')::DATE AS last_load,
    greatest(
        last_report - if(platform = 'social', least(28, greatest(-1, 28 + (last_report - last_load))), 3)::INT,
        DATE '2025-06-30' - 366
    ) AS load_from,
    DATE '2025-06-30' AS load_to, greatest(load_to - load_from + 1, 0) AS day_count
FROM ad_api_records
WHERE campaign_id IS NOT NULL
GROUP BY platform, campaign_id
