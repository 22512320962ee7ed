-- uses: api_records
-- Every pull of a daily report with its figures.
SELECT *, body ->> '$.campaign.name' AS campaign_name, body ->> '$.currency' AS currency,
    try_cast(body ->> '$.metrics.impressions' AS BIGINT) AS impressions,
    try_cast(body ->> '$.metrics.clicks' AS BIGINT) AS clicks,
    try_cast(body ->> '$.metrics.cost_micros' AS BIGINT) AS cost_micros,
    coalesce(try_cast(body ->> '$.metrics.spend' AS DECIMAL(28, 6)), cost_micros * 0.000001) AS cost
FROM api_records
WHERE report_date IS NOT NULL
