-- uses: api_records
FROM api_records
WHERE report IN ('adgroup', 'audience')
QUALIFY row_number() OVER (PARTITION BY platform, report, object_id ORDER BY recordstamp DESC, record_id DESC) = 1
