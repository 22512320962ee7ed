-- uses: live_records
SELECT id AS lead_id, sha256(record_name) AS name_hash, NULL::VARCHAR AS description, '' AS lead_source,
    if(length(postal_code) <= 4, '', left(postal_code, 4)) || 'XXXXX' AS postal_code,
    'XXXXX' || if(length(phone) <= 4, '', right(phone, 4)) AS phone,
    'XXXXX' || regexp_extract(email, '^[^@]*(@[^@]*)$', 1) AS email,
    date_trunc('year', created_at AT TIME ZONE 'UTC')::DATE AS created_year
FROM live_records
WHERE object_name = 'Lead' AND (country IN ('DE', 'FR') OR industry = 'Media')
