-- uses: live_records
SELECT *, (
    SELECT min(a.created_at) FROM live_records a WHERE a.object_name IN ('Task', 'Event') AND a.who_id = l.id
) AS first_response
FROM live_records l
WHERE object_name = 'Lead'
