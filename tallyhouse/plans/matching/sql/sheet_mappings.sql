-- uses: csv_records, products
-- The mappings of every edition of the hand-edited sheets; edition 1 is the newest.
WITH editions AS (
    SELECT file_name, dense_rank() OVER (ORDER BY (modified_at AT TIME ZONE 'UTC')::DATE DESC) AS edition
    FROM (SELECT DISTINCT file_name, modified_at FROM feed_lines WHERE feed = 'review')
)
SELECT edition, try_cast(field['AdGroupID'] AS BIGINT) AS adgroup_id, field['Sign'] AS sign, full_path,
    min(node) AS node
FROM csv_records
JOIN editions USING (file_name)
JOIN products ON full_path = field['Category']
WHERE adgroup_id IS NOT NULL AND sign IN ('Positive', 'Negative')
GROUP BY ALL
