-- uses: latest_settings
SELECT platform, adgroup_id, place, try_cast(entry ->> 'id' AS BIGINT) AS criterion_id, entry ->> 'type' AS type,
    entry ->> 'text' AS text, try_cast(entry ->> 'negative' AS BOOLEAN) AS negative, entry ->> 'status' AS status
FROM (
    SELECT platform, object_id AS adgroup_id, json_extract(body, '$.criteria[*]') AS entries, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS place
    FROM latest_settings
    WHERE report = 'adgroup'
)
