-- uses: sheet_mappings
WITH judged AS (
    SELECT *, sign = 'Negative' AND EXISTS (
        FROM sheet_mappings p
        WHERE p.edition = 1 AND p.adgroup_id = m.adgroup_id AND p.sign = 'Positive'
            AND starts_with(p.full_path, m.full_path)
    ) AS is_conflict
    FROM sheet_mappings m
)
SELECT adgroup_id, coalesce(list(node ORDER BY node) FILTER (edition = 1 AND sign = 'Positive'), []) AS positives,
    coalesce(list(node ORDER BY node) FILTER (edition = 1 AND sign = 'Negative' AND NOT is_conflict), []) AS negatives,
    count(*) FILTER (edition = 1 AND is_conflict) AS conflicts,
    list(sign || node ORDER BY sign, node) FILTER (edition = 1)
        IS DISTINCT FROM list(sign || node ORDER BY sign, node) FILTER (edition = 2) AS changed
FROM judged
GROUP BY adgroup_id
HAVING min(edition) = 1
