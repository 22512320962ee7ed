-- uses: email_records
SELECT split_part(file_name, '_', 1) AS kind, try_cast(field['JobID'] AS BIGINT) AS job_id,
    field['SubscriberKey'] AS subscriber_key, try_cast(field['EventDate'] AS TIMESTAMP) + INTERVAL 6 HOUR AS event_time,
    CASE WHEN lower(field['IsUnique']) IN ('1', 'true') THEN true
        WHEN lower(field['IsUnique']) IN ('0', 'false') THEN false END AS is_unique
FROM email_records
WHERE job_id IS NOT NULL AND subscriber_key IS NOT NULL AND (kind IN ('sent', 'bounce') OR event_time IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY kind, job_id, subscriber_key, if(kind IN ('sent', 'bounce'), NULL, event_time) ORDER BY delivery DESC
) = 1
