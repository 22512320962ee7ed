WITH features AS (
    SELECT (modified_at, file_name, line_no) AS delivery, if(json_valid(line), line, NULL)::JSON AS body,
        try_cast(body ->> 'lon' AS DOUBLE) AS lon, try_cast(body ->> 'lat' AS DOUBLE) AS lat,
        [
            (t ->> 'value') FOR t IN json_extract(body, '$.tags[*]')
            IF (t ->> 'key') IN ('addr:postcode', 'postcode', 'postal_code')
        ][1] AS pstlz
    FROM feed_lines
    WHERE feed = 'places'
), edges AS (
    SELECT land1, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM config_entries WHERE tabname = 'border'
), inside AS (
    SELECT land1, pstlz, delivery, lon, lat
    FROM features
    JOIN edges ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY ALL
    HAVING count(*) FILTER (
            (a.lat > lat) <> (b.lat > lat) AND lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
        ) % 2 = 1
        AND NOT bool_or(
            (b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
            AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
        )
)
SELECT land1, pstlz, first(lon ORDER BY delivery) AS lon, first(lat ORDER BY delivery) AS lat, count(*) AS features,
    customers
FROM inside
JOIN (
    SELECT land1, pstlz, count(*) AS customers FROM business_partners
    WHERE koart = 'D' AND land1 <> '' AND pstlz <> '' GROUP BY ALL
) USING (land1, pstlz)
GROUP BY ALL
