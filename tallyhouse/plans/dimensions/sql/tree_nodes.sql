-- The current nodes that hang on a root, each with its path from there.
WITH RECURSIVE current AS (
    FROM hierarchy_nodes WHERE extract_date = '2025-07-01' AND hier_type IN ('FSV', 'COST', 'PROFIT')
), reached AS (
    SELECT *, [node] AS path FROM current WHERE parent IS NULL
    UNION ALL
    SELECT child.*, list_append(path, child.node)
    FROM reached
    JOIN current child ON child.hier_type = reached.hier_type AND child.parent = reached.node
)
SELECT *, len(path) - 1 AS depth FROM reached
