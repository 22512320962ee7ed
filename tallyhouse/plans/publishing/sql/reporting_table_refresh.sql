SELECT date_trunc('month', budat)::DATE AS month_start, count(*) AS row_count, sum(dmbtr) AS stored_total
FROM journal_lines
WHERE koart IN ('D', 'K') AND augdt IS NULL AND year(budat) = 2025
GROUP BY ALL
