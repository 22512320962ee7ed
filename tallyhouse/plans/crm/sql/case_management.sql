-- uses: case_details
SELECT priority, country, date_trunc('month', opened_on)::DATE AS month_start, count(*) AS case_count,
    count(*) FILTER (NOT is_closed) AS open_count, count(*) FILTER (is_closed) AS closed_count,
    count(*) FILTER (NOT is_queued) AS assigned_count,
    count(*) FILTER (is_queued AND NOT is_closed) AS open_unassigned,
    count(*) FILTER (status = 'Escalated' AND NOT is_closed) AS open_escalated,
    coalesce(sum(age_days), 0)::BIGINT AS age_days, coalesce(sum(resolution_days), 0)::BIGINT AS resolution_days
FROM case_details
GROUP BY ALL
