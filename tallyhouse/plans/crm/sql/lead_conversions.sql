-- uses: answered_leads, live_records, day_rates
SELECT l.id AS lead_id, l.status, u.record_name AS owner_name, first_response, o.id AS opportunity_id,
    o.amount AS amount_usd, o.amount * to_eur AS amount_eur
FROM answered_leads l
LEFT JOIN live_records u ON u.id = l.owner_id AND u.object_name = 'User'
LEFT JOIN live_records o ON o.id = l.converted_opportunity_id AND o.object_name = 'Opportunity'
LEFT JOIN day_rates ON fcurr = 'USD' AND rate_date = coalesce(o.close_date, DATE '2025-07-01')
