-- uses: tree_nodes
-- Each posted account and centre with every node that it lies under, roots included.
WITH members AS (
    SELECT 'FSV' AS hier_type, racct AS member FROM journal_lines
    UNION SELECT 'COST', rcntr FROM journal_lines
    UNION SELECT 'PROFIT', prctr FROM journal_lines
), hanging AS (
    SELECT hier_type, member, path, unnest(path) AS node
    FROM (SELECT hier_type, path, unnest(ranges) AS held FROM tree_nodes)
    JOIN members USING (hier_type)
    WHERE member BETWEEN held.valfrom AND held.valto
)
SELECT hier_type, path[1] AS root_node, member, node, min(len(path) - list_position(path, node) + 1) AS distance
FROM hanging
GROUP BY ALL
