-- uses: ad_pulls
SELECT record_id, platform, object_id AS criterion_id, report_date,
    struct_pack(impressions, clicks, cost_micros) AS metrics,
    {'score': try_cast(body ->> '$.quality.score' AS BIGINT), 'page': {'rating': body ->> '$.quality.page.rating'}}
        AS quality
FROM ad_pulls
WHERE report = 'criterion'
QUALIFY recordstamp = max(recordstamp) OVER (PARTITION BY platform, object_id, report_date)
