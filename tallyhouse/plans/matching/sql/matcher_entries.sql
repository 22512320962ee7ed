-- One row per entry of the matcher's replies; the last one of each campaign is current.
SELECT file_name, line_no, entry_no, entry ->> 'campaign_id' AS campaign_ref, entry ->> 'category_id' AS category_id,
    entry ->> 'reason' AS reason,
    row_number() OVER (PARTITION BY campaign_ref ORDER BY (modified_at, file_name, line_no, entry_no) DESC) = 1
        AS is_current
FROM (
    SELECT *, json_extract(if(json_valid(line), line, NULL), '$.matches[*]') AS entries, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS entry_no
    FROM feed_lines
    WHERE feed = 'matcher'
)
