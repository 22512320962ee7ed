-- uses: postcode_centroids
WITH runs AS (
    SELECT (modified_at, file_name, line_no) AS delivery, if(json_valid(line), line, NULL)::JSON AS body,
        try_cast(body ->> 'creation_time' AS TIMESTAMP) AS created, try_cast(body ->> 'lon' AS DOUBLE) AS west,
        try_cast(body ->> 'lat' AS DOUBLE) AS south, json_extract(body, '$.forecast[*]') AS forecast
    FROM feed_lines
    WHERE feed = 'weather'
), newest AS (
    SELECT max(created)::DATE AS issued_on, issued_on - if(hour(max(created)) = 18, 0, 1) AS cut FROM runs
), readings AS (
    SELECT land1, pstlz, created, delivery, place, try_cast(r ->> 'time' AS TIMESTAMP) AS taken,
        taken::DATE AS weather_date, try_cast(r ->> 'temperature' AS DECIMAL(9, 4)) AS temperature, issued_on, cut
    FROM (SELECT *, unnest(forecast) AS r, generate_subscripts(forecast, 1) AS place FROM runs)
    JOIN postcode_centroids ON lon > west AND lon < west + 0.25 AND lat > south AND lat < south + 0.25
    CROSS JOIN newest
    WHERE temperature IS NOT NULL
), known AS (
    SELECT land1, pstlz, weather_date, min(temperature) AS min_temp, max(temperature) AS max_temp,
        'OBSERVED' AS value_type
    FROM readings WHERE taken = created AND weather_date <= cut GROUP BY ALL
    UNION ALL
    SELECT land1, pstlz, weather_date, min(temperature), max(temperature), 'FORECAST'
    FROM (
        FROM readings WHERE created::DATE = issued_on AND weather_date > cut
        QUALIFY row_number() OVER (PARTITION BY land1, pstlz, taken ORDER BY created DESC, delivery DESC, place) = 1
    )
    GROUP BY ALL
    HAVING hour(max(taken)) IN (21, 23)
), estimates AS (
    SELECT land1, pstlz, wanted::DATE AS weather_date,
        round(avg((min_temp * 10000)::INT))::DECIMAL(9, 0) * 0.0001,
        round(avg((max_temp * 10000)::INT))::DECIMAL(9, 0) * 0.0001, 'ESTIMATED'
    FROM generate_series(DATE '2025-06-01', DATE '2025-09-28', INTERVAL 1 DAY) days(wanted)
    JOIN known ON strftime(known.weather_date, '%m%d') = strftime(wanted, '%m%d')
    GROUP BY land1, pstlz, wanted
)
FROM known
UNION ALL
FROM estimates ANTI JOIN known USING (land1, pstlz, weather_date)
