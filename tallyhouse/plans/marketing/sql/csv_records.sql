-- Each non-empty line after a header as a map from column name to text.
WITH split AS (
    SELECT *, [
        nullif(if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)"$', 1), '""', '"'), f), '')
        FOR f IN regexp_extract_all(',' || if(line_no = 1, ltrim(line, chr(65279)), line),
            ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS fields
    FROM feed_lines
    WHERE feed NOT IN ('places', 'weather', 'matcher') AND line <> ''
)
SELECT r.feed, r.file_name, r.modified_at, (r.modified_at, r.file_name, r.line_no) AS delivery, h.fields AS header,
    map(h.fields, list_resize(r.fields, len(h.fields))) AS field
FROM split r
JOIN split h ON h.file_name = r.file_name AND h.line_no = 1 AND r.line_no > 1
