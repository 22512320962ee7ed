-- uses: live_records, day_rates
SELECT o.id AS opportunity_id, o.owner_id, u.record_name AS owner_name, a.record_name AS account_name, a.industry,
    o.status AS stage,
    CASE WHEN NOT o.is_closed THEN 'open' WHEN o.is_closed AND o.is_won THEN 'won'
        WHEN o.is_closed AND NOT o.is_won THEN 'lost' END AS outcome,
    o.close_date, o.amount * to_eur AS total_value, total_value * o.probability / 100 AS expected_value
FROM live_records o
LEFT JOIN live_records u ON u.id = o.owner_id AND u.object_name = 'User'
LEFT JOIN live_records a ON a.id = o.account_id AND a.object_name = 'Account'
LEFT JOIN day_rates ON fcurr = 'USD' AND rate_date = o.close_date
WHERE o.object_name = 'Opportunity'
