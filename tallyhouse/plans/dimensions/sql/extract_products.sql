-- The products of every extract, found level by level from the top.
WITH RECURSIVE named AS (
    SELECT extract_date, node, stufe, texts, [t.txt FOR t IN texts IF t.spras = 'E'][1] AS product_name
    FROM hierarchy_nodes
    WHERE hier_type = 'PRODUCT' AND product_name IS NOT NULL
), found AS (
    SELECT *, NULL::VARCHAR AS parent, product_name AS full_path, [node] AS codes, [product_name] AS names
    FROM named
    WHERE stufe = 1
    UNION ALL
    SELECT child.*, found.node, full_path || '/' || child.product_name,
        list_append(codes, child.node), list_append(names, child.product_name)
    FROM found
    JOIN named child ON child.extract_date = found.extract_date AND child.stufe = found.stufe + 1
        AND starts_with(child.node, found.node)
    QUALIFY row_number() OVER (PARTITION BY child.extract_date, child.node ORDER BY length(found.node) DESC) = 1
)
FROM found
