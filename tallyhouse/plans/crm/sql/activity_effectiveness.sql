-- uses: live_records, sales_activities
SELECT object_name, owner_id,
    CASE
        WHEN object_name = 'Lead' AND is_converted THEN 'converted'
        WHEN object_name = 'Lead' AND t.status = 'Unqualified' THEN 'unqualified'
        WHEN object_name = 'Lead' THEN 'other'
        WHEN NOT is_closed THEN 'open'
        WHEN is_closed AND is_won THEN 'won'
        WHEN is_closed AND NOT is_won THEN 'lost'
        ELSE 'other'
    END AS outcome,
    count(DISTINCT id) AS target_count, count(DISTINCT id) FILTER (activity_id IS NOT NULL) AS touched_count,
    count(activity_id) AS activity_count
FROM live_records t
LEFT JOIN sales_activities a ON a.status = 'Completed' AND coalesce(opportunity_id, lead_id) = t.id
WHERE object_name IN ('Opportunity', 'Lead')
GROUP BY ALL
