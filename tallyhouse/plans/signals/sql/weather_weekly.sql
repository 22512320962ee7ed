-- uses: weather_daily_refresh
SELECT land1, pstlz, date_trunc('week', weather_date)::DATE AS week_start, count(*) AS day_count,
    min(min_temp) AS min_temp, max(max_temp) AS max_temp,
    round(avg((min_temp * 10000)::INT))::DECIMAL(9, 0) * 0.0001 AS avg_min_temp,
    round(avg((max_temp * 10000)::INT))::DECIMAL(9, 0) * 0.0001 AS avg_max_temp
FROM weather_daily_refresh
GROUP BY ALL
