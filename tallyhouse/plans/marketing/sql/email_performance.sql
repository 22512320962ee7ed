-- uses: email_events, csv_records
WITH jobs AS (
    SELECT try_cast(field['JobID'] AS BIGINT) AS job_id, field['EmailName'] AS email_name,
        try_cast(field['SchedTime'] AS TIMESTAMP)::DATE AS sched_date
    FROM csv_records
    WHERE feed = 'email_job' AND list_has_all(header, ['JobID', 'EmailName', 'SchedTime']) AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY delivery DESC) = 1
)
SELECT job_id, email_name, sched_date, count(*) FILTER (kind = 'sent') AS sent,
    count(*) FILTER (kind = 'bounce') AS bounces, count(*) FILTER (kind = 'open') AS opens,
    count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'unsubscribe') AS unsubscribes,
    count(*) FILTER (kind = 'open' AND is_unique) AS unique_opens,
    count(*) FILTER (kind = 'click' AND is_unique) AS unique_clicks,
    greatest(sent - bounces, 0) AS delivered,
    100 * unique_opens / nullif(delivered, 0) AS open_rate, 100 * unique_clicks / nullif(delivered, 0) AS click_rate,
    100 * bounces / nullif(sent, 0) AS bounce_rate, 100 * unsubscribes / nullif(sent, 0) AS unsubscribe_rate
FROM jobs
LEFT JOIN email_events USING (job_id)
GROUP BY job_id, email_name, sched_date
