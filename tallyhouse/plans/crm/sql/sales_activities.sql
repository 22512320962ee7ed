-- uses: live_records
SELECT a.id AS activity_id, a.object_name AS activity_type,
    CASE WHEN a.object_name = 'Task' THEN a.status WHEN a.end_date < '2025-07-01' THEN 'Completed'
        WHEN a.activity_date > '2025-07-01' THEN 'Not Started' ELSE 'In Progress' END AS status,
    if(a.object_name = 'Task', a.priority, 'Normal') AS priority,
    if(a.object_name = 'Task', a.activity_date, a.end_date) AS due_date,
    o.id AS opportunity_id, o.status AS opportunity_stage, l.id AS lead_id, l.status AS lead_status,
    u.record_name AS owner_name
FROM live_records a
LEFT JOIN live_records o ON o.id = a.what_id AND o.object_name = 'Opportunity'
LEFT JOIN live_records l ON l.id = a.who_id AND l.object_name = 'Lead'
LEFT JOIN live_records u ON u.id = a.owner_id AND u.object_name = 'User'
WHERE a.object_name IN ('Task', 'Event')
