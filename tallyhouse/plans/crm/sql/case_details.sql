-- uses: live_records
SELECT c.id AS case_id, a.record_name AS account_name, a.country, c.priority, c.status, c.is_closed,
    c.owner_id LIKE '00G%' AS is_queued, (c.created_at AT TIME ZONE 'UTC')::DATE AS opened_on,
    if(NOT c.is_closed, DATE '2025-07-01' - opened_on, NULL) AS age_days,
    (c.closed_at AT TIME ZONE 'UTC')::DATE - opened_on AS resolution_days
FROM live_records c
LEFT JOIN live_records a ON a.id = c.account_id AND a.object_name = 'Account'
WHERE c.object_name = 'Case'
