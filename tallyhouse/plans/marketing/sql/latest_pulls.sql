-- uses: ad_pulls
FROM ad_pulls
QUALIFY row_number() OVER (
    PARTITION BY platform, report, object_id, report_date, country, placement ORDER BY recordstamp DESC, record_id DESC
) = 1
