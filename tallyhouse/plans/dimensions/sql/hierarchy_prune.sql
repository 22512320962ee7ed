-- uses: tree_nodes
WITH remaining AS (
    FROM tree_nodes
    WHERE NOT (hier_type = 'FSV' AND 'EXPENSES' IN path) AND NOT (hier_type = 'COST' AND 'CC_LEGAL05' IN path)
)
SELECT hier_type, node, parent, depth,
    (SELECT count(*) - 1 FROM remaining r WHERE r.hier_type = n.hier_type AND n.node IN r.path) AS descendants
FROM remaining n
