-- uses: answered_leads
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month_start, lead_source, industry,
    count(*) AS leads, count(*) FILTER (is_converted) AS converted, count(first_response) AS answered,
    coalesce(sum(trunc((epoch_us(first_response) - epoch_us(created_at)) / 3600000000)), 0)::BIGINT AS response_hours
FROM answered_leads
GROUP BY ALL
