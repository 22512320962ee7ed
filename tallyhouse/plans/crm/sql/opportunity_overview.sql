-- uses: opportunity_details
SELECT owner_id, industry, date_trunc('month', close_date)::DATE AS close_month, owner_name, count(*) AS total_count,
    count(*) FILTER (outcome = 'open') AS open_count,
    count(*) FILTER (outcome = 'won') AS won_count,
    count(*) FILTER (outcome = 'lost') AS lost_count,
    coalesce(sum(total_value) FILTER (outcome = 'open'), 0) AS open_value,
    coalesce(sum(total_value) FILTER (outcome = 'won'), 0) AS won_value,
    coalesce(sum(total_value) FILTER (outcome = 'lost'), 0) AS lost_value,
    coalesce(sum(expected_value), 0) AS expected_value
FROM opportunity_details
GROUP BY ALL
